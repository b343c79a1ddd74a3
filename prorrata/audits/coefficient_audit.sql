-- The buildings with faulty coefficients.
-- uses: placed_charges
WITH buildings AS (
    SELECT c.id AS id_consorcio, count(u.id) AS units,
           count(u.id) FILTER (coeficiente IS NULL OR coeficiente <= 0) AS bad_units,
           coalesce(sum(coeficiente), 0)::DECIMAL(18, 2) AS coefficient_sum,
           (SELECT coalesce(sum(importe), 0)::DECIMAL(28, 2) FROM placed_charges g
            WHERE g.id_consorcio = c.id) AS charges_total
    FROM consorcio c LEFT JOIN unidad_funcional u ON u.id_consorcio = c.id GROUP BY c.id
)
SELECT *, round(charges_total * (100 - coefficient_sum) * 0.01, 2)::DECIMAL(28, 2) AS unallocated
FROM buildings WHERE coefficient_sum <> 100 OR bad_units > 0
