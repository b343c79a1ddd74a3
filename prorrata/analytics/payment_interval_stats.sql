-- The gaps between each unit's payment days.
WITH days AS (
    SELECT *, (fecha - lag(fecha) OVER (PARTITION BY id_uf ORDER BY fecha))::INT AS gap
    FROM (SELECT DISTINCT id_uf, fecha FROM pago WHERE importe > 0 AND fecha IS NOT NULL)
)
SELECT u.id AS id_uf, count(fecha) AS payment_days, max(fecha) AS last_payment,
       min(gap) AS min_gap, max(gap) AS max_gap, floor(avg(gap))::INT AS mean_gap,
       quantile_disc(gap, 0.5) AS median_gap
FROM unidad_funcional u LEFT JOIN days d ON d.id_uf = u.id GROUP BY u.id
