-- The largest building's weekly collections against extraordinary charges.
-- uses: placed_payments, placed_charges, largest_consortium
WITH in_range AS (
    SELECT *, min(fecha) OVER w AS first_day, max(fecha) OVER w AS last_day
    FROM placed_payments WHERE fecha BETWEEN DATE '2024-03-15' AND DATE '2025-06-18'
    WINDOW w AS (PARTITION BY anio, semana)
), weeks AS (
    SELECT anio, semana, first_day, last_day, coalesce(sum(p.importe), 0) AS amount
    FROM in_range p
    JOIN placed_charges USING (id_consorcio, anio, mes)
    JOIN largest_consortium USING (id_consorcio)
    WHERE id_tipo_gasto = 1 GROUP BY anio, semana, first_day, last_day
)
SELECT anio, semana, first_day AS fecha_inicio_semana, last_day AS fecha_fin_semana,
       0::DECIMAL(28, 2) AS recaudacion_ordinaria,
       amount::DECIMAL(28, 2) AS recaudacion_extraordinaria,
       amount::DECIMAL(28, 2) AS recaudacion_total,
       (SELECT round(((sum(amount) * 1000)::HUGEINT // count(*)) * 0.001, 2)
        FROM weeks)::DECIMAL(28, 2) AS promedio_periodo,
       (sum(amount) OVER (ORDER BY first_day))::DECIMAL(28, 2) AS acumulado_progresivo
FROM weeks
