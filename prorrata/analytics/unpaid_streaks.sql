-- Runs of two or more unpaid months.
-- uses: unit_months
WITH unpaid AS (
    SELECT *, anio * 12 + mes - rank() OVER (PARTITION BY id_uf ORDER BY month_start) AS streak
    FROM unit_months WHERE due > 0 AND paid <= 0
)
SELECT id_uf, min(month_start) AS first_month, max(month_start) AS last_month,
       count(*)::INT AS months, sum(due)::DECIMAL(28, 2) AS amount,
       max(month_start) = (SELECT max(make_date(anio, mes, 1)) FROM expensa e
                           WHERE e.id_consorcio = unpaid.id_consorcio) AS ongoing
FROM unpaid GROUP BY id_uf, id_consorcio, streak HAVING count(*) >= 2
