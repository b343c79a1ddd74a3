-- Every unit's balance with compound interest, October 2023 to September 2025.
-- uses: unit_months
WITH RECURSIVE payments AS (
    SELECT id_uf, date_trunc('month', fecha)::DATE AS month_start, sum(importe) AS paid
    FROM pago GROUP BY ALL
), grid AS (
    SELECT id_uf, month_start, coalesce(d.due, 0)::DECIMAL(28, 2) AS due,
           coalesce(p.paid, 0)::DECIMAL(28, 2) AS paid, step
    FROM (SELECT *, (DATE '2023-10-01' + to_months(step))::DATE AS month_start
          FROM (SELECT id AS id_uf, unnest(range(24)) AS step FROM unidad_funcional))
    LEFT JOIN unit_months d USING (id_uf, month_start)
    LEFT JOIN payments p USING (id_uf, month_start)
), openings (id_uf, step, opening) AS (
    SELECT id, 0, 0::DECIMAL(28, 2) FROM unidad_funcional
    UNION ALL
    SELECT id_uf, step + 1, opening + round(greatest(opening, 0) * 0.05, 2) + due - paid
    FROM openings JOIN grid USING (id_uf, step)
)
SELECT g.id_uf, year(month_start)::INT AS anio, month(month_start)::INT AS mes,
       this.opening AS opening_balance,
       round(greatest(this.opening, 0) * 0.05, 2)::DECIMAL(28, 2) AS interest,
       due, paid, following.opening AS closing_balance
FROM grid g
JOIN openings this ON this.id_uf = g.id_uf AND this.step = g.step
JOIN openings following ON following.id_uf = g.id_uf AND following.step = g.step + 1
