-- Weekly collections of 2023 to 2025, each payment counted once per charge that it meets.
-- uses: placed_payments, placed_charges
WITH weeks AS (
    SELECT anio, semana, min(fecha) AS first_day, max(fecha) AS last_day,
           coalesce(sum(p.importe) FILTER (id_tipo_gasto = 0), 0) AS ordinary,
           coalesce(sum(p.importe) FILTER (id_tipo_gasto IS NOT NULL), 0) AS amount
    FROM placed_payments p LEFT JOIN placed_charges USING (id_consorcio, anio, mes)
    WHERE anio BETWEEN 2023 AND 2025 GROUP BY anio, semana
)
SELECT anio, semana, first_day AS fecha_inicio_semana, last_day AS fecha_fin_semana,
       ordinary::DECIMAL(28, 2) AS recaudacion_ordinaria,
       (amount - ordinary)::DECIMAL(28, 2) AS recaudacion_extraordinaria,
       amount::DECIMAL(28, 2) AS recaudacion_total,
       (SELECT round(((sum(amount) * 1000)::HUGEINT // count(*)) * 0.001, 2)
        FROM weeks)::DECIMAL(28, 2) AS promedio_periodo,
       (sum(amount) OVER (ORDER BY first_day))::DECIMAL(28, 2) AS acumulado_progresivo
FROM weeks
