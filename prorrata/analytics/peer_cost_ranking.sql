-- Each building's monthly cost per unit in 2024, among its peers.
-- uses: category_amounts
WITH sizes AS (
    SELECT id_consorcio, count(*) AS units FROM unidad_funcional GROUP BY ALL
), costs AS (
    SELECT id_consorcio, category,
           CASE WHEN units < 10 THEN 'SMALL' WHEN units < 50 THEN 'MEDIUM' ELSE 'LARGE' END
               AS size_band,
           round(((sum(amount) * 1000)::HUGEINT // (units * count(*))) * 0.001, 2)::DECIMAL(28, 2)
               AS unit_cost
    FROM category_amounts JOIN sizes USING (id_consorcio)
    WHERE anio = 2024 GROUP BY id_consorcio, category, units
)
SELECT *, count(*) OVER w AS peers, rank() OVER (w ORDER BY unit_cost DESC) AS cost_rank,
       quantile_disc(unit_cost, 0.5) OVER w AS peer_median
FROM costs WINDOW w AS (PARTITION BY category, size_band)
