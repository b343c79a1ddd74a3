-- Ordinary charges per building, category and month.
-- uses: placed_charges
SELECT id_consorcio, upper(trim(concepto, ' ')) AS category, anio, mes,
       anio * 12 + mes AS month_no, sum(importe)::DECIMAL(28, 2) AS amount
FROM placed_charges
WHERE id_tipo_gasto = 0 AND concepto IS NOT NULL AND importe IS NOT NULL
GROUP BY ALL
