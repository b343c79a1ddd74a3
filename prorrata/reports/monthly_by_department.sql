-- The collections of 2025 by department and month.
WITH cells AS (
    SELECT upper(trim(depto, ' ')) AS departamento, month(fecha) AS mes,
           if(depto IS NOT NULL AND year(fecha) = 2025, importe, 0) AS amount
    FROM unidad_funcional u LEFT JOIN pago p ON p.id_uf = u.id
)
SELECT departamento, coalesce(COLUMNS(* EXCLUDE departamento), 0)::DECIMAL(28, 2)
FROM cells PIVOT (sum(amount) FOR mes IN (
    1 AS enero, 2 AS febrero, 3 AS marzo, 4 AS abril, 5 AS mayo, 6 AS junio, 7 AS julio,
    8 AS agosto, 9 AS septiembre, 10 AS octubre, 11 AS noviembre, 12 AS diciembre))
