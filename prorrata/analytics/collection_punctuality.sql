-- Each billed month's collections by how punctual they were.
-- uses: building_months, placed_payments
WITH timed AS (
    SELECT *, CASE WHEN first_due IS NULL OR second_due IS NULL THEN 'unclassified'
                   WHEN fecha <= first_due THEN 'on time'
                   WHEN fecha <= second_due THEN 'in grace'
                   ELSE 'late' END AS timing
    FROM building_months
    LEFT JOIN (FROM placed_payments WHERE importe > 0) USING (id_consorcio, anio, mes)
)
SELECT id_consorcio, anio, mes,
       (SELECT count(*) FROM unidad_funcional u WHERE u.id_consorcio = t.id_consorcio) AS units,
       count(DISTINCT id_uf) AS paying_units,
       coalesce(sum(importe) FILTER (timing = 'on time'), 0)::DECIMAL(28, 2) AS on_time,
       coalesce(sum(importe) FILTER (timing = 'in grace'), 0)::DECIMAL(28, 2) AS in_grace,
       coalesce(sum(importe) FILTER (timing = 'late'), 0)::DECIMAL(28, 2) AS late,
       coalesce(sum(importe) FILTER (timing = 'unclassified'), 0)::DECIMAL(28, 2) AS unclassified,
       sum(importe::DECIMAL(28, 2) * (fecha - first_due))::DOUBLE / sum(importe) AS weighted_delay
FROM timed t GROUP BY id_consorcio, anio, mes
