-- The expenses at five levels of detail.
-- uses: placed_charges
SELECT CASE grouping(id_consorcio, anio, category)
            WHEN 0 THEN 'CONSORTIUM_YEAR_CATEGORY' WHEN 1 THEN 'CONSORTIUM_YEAR'
            WHEN 4 THEN 'YEAR_CATEGORY' WHEN 5 THEN 'YEAR' ELSE 'TOTAL' END AS grain,
       id_consorcio, anio, category, count(*) AS charges,
       count(DISTINCT id_consorcio) AS consortia,
       coalesce(sum(importe), 0)::DECIMAL(28, 2) AS total
FROM (SELECT *, if(id_tipo_gasto = 1, 'EXTRAORDINARIO',
                   coalesce(upper(trim(concepto, ' ')), 'SIN CONCEPTO')) AS category
      FROM placed_charges)
GROUP BY GROUPING SETS (
    (id_consorcio, anio, category), (id_consorcio, anio), (anio, category), (anio), ())
HAVING count(*) > 0
