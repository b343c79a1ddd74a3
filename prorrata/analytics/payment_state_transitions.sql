-- Moves between payment states in successive months.
-- uses: unit_months
WITH states AS (
    SELECT *,
           CASE WHEN paid <= 0 THEN 'NONE' WHEN paid < due THEN 'PARTIAL' ELSE 'FULL' END AS state
    FROM unit_months WHERE due > 0
), moves AS (
    SELECT b.anio, b.mes, a.state AS from_state, b.state AS to_state, count(*) AS units,
           sum(b.due)::DECIMAL(28, 2) AS due_total
    FROM states a JOIN states b
      ON b.id_uf = a.id_uf AND b.month_start = a.month_start + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, units / sum(units) OVER (PARTITION BY anio, mes, from_state) AS share FROM moves
