-- Each unit's balance after all charges and payments.
-- uses: placed_payments, placed_charges
WITH movements (id_uf, debit, credit, payment, fecha) AS (
    SELECT u.id, coalesce(importe::DECIMAL(28, 2) * coeficiente * 0.01, 0), 0, NULL, NULL
    FROM placed_charges JOIN unidad_funcional u USING (id_consorcio)
    UNION ALL
    SELECT id_uf, 0, coalesce(importe, 0), id, fecha
    FROM placed_payments WHERE id_consorcio IS NOT NULL
)
SELECT id_uf, sum(debit)::DECIMAL(28, 6) AS billed, sum(credit)::DECIMAL(28, 2) AS paid,
       sum(debit - credit)::DECIMAL(28, 6) AS balance, count(payment) AS payments,
       max(fecha) AS last_payment
FROM movements GROUP BY id_uf
