-- The collections of 2025 by expense type and month, once per charge met.
-- uses: placed_payments, placed_charges
WITH cells AS (
    SELECT id_tipo_gasto + 1 AS orden, mes, p.importe AS amount
    FROM placed_payments p JOIN placed_charges USING (id_consorcio, anio, mes) WHERE anio = 2025
)
SELECT ['Ordinario', 'Extraordinario'][orden] AS tipo_gasto, orden,
       coalesce(COLUMNS(* EXCLUDE orden), 0)::DECIMAL(28, 2)
FROM cells PIVOT (sum(amount) FOR mes IN (
    1 AS enero, 2 AS febrero, 3 AS marzo, 4 AS abril, 5 AS mayo, 6 AS junio, 7 AS julio,
    8 AS agosto, 9 AS septiembre, 10 AS octubre, 11 AS noviembre, 12 AS diciembre))
