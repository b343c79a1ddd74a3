-- The payments under every 500,000th peso, starting at 125,000.
WITH laid_out AS (
    SELECT id, id_uf, importe, (sum(importe) OVER (ORDER BY id))::DECIMAL(28, 2) AS running_total
    FROM pago WHERE importe > 0
)
SELECT *, (((running_total + 375000) * 100)::HUGEINT // 50000000
           - ((running_total - importe + 375000) * 100)::HUGEINT // 50000000)::BIGINT AS hits
FROM laid_out WHERE hits > 0
