-- Monthly collections split in proportion to the charges of each type.
-- uses: placed_payments, building_months
WITH months AS (
    SELECT id_consorcio, anio, mes, coalesce(sum(importe), 0)::DECIMAL(28, 2) AS collected,
           (greatest(any_value(ordinary), 0) * 100)::HUGEINT AS o,
           (greatest(any_value(extraordinary), 0) * 100)::HUGEINT AS e
    FROM placed_payments LEFT JOIN building_months USING (id_consorcio, anio, mes)
    WHERE id_consorcio IS NOT NULL AND fecha IS NOT NULL GROUP BY ALL
)
SELECT id_consorcio, anio, mes, collected,
       coalesce(sign(collected) * 0.01
                * (((abs(collected) * 200)::HUGEINT * o + o + e) // nullif(2 * (o + e), 0)),
                0)::DECIMAL(28, 2) AS ordinary,
       if(o + e > 0, collected - ordinary, 0)::DECIMAL(28, 2) AS extraordinary,
       if(o + e > 0, 0, collected)::DECIMAL(28, 2) AS unallocated
FROM months
