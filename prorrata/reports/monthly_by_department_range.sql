-- The largest building's collections by department, April to September 2024.
-- uses: largest_consortium
WITH cells AS (
    SELECT upper(trim(depto, ' ')) AS departamento, month(fecha) AS mes,
           if(depto IS NOT NULL AND year(fecha) = 2024, importe, 0) AS amount
    FROM unidad_funcional u
    JOIN largest_consortium USING (id_consorcio)
    LEFT JOIN pago p ON p.id_uf = u.id
)
SELECT departamento, coalesce(COLUMNS(* EXCLUDE departamento), 0)::DECIMAL(28, 2)
FROM cells PIVOT (sum(amount) FOR mes IN (
    4 AS abril, 5 AS mayo, 6 AS junio, 7 AS julio, 8 AS agosto, 9 AS septiembre))
