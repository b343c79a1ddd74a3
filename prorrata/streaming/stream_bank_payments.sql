-- The new payments after all bank files, with how often each was sent.
-- uses: import_bank_payments, bank_lines
SELECT p.*, count(*) AS times_sent, count(DISTINCT l.importe) > 1 AS corrected
FROM import_bank_payments p JOIN bank_lines l USING (id) GROUP BY ALL
