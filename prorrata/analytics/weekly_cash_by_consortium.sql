-- Each building's weekly income and outgoings.
-- uses: placed_payments, placed_charges
WITH movements (id_consorcio, day, is_payment, amount) AS (
    SELECT id_consorcio, fecha, true, coalesce(importe, 0) FROM placed_payments
    WHERE id_consorcio IS NOT NULL AND fecha IS NOT NULL
    UNION ALL
    SELECT id_consorcio, coalesce(primer_fecha_vto, make_date(anio, mes, 1)), false,
           coalesce(importe, 0)
    FROM placed_charges
), weeks AS (
    SELECT id_consorcio, year(day)::INT AS anio,
           strftime(day, '%U')::INT + (dayofweek(date_trunc('year', day)) <> 0)::INT AS semana,
           count(*) FILTER (is_payment) AS payments,
           sum(if(is_payment, amount, 0))::DECIMAL(28, 2) AS income,
           sum(if(is_payment, 0, amount))::DECIMAL(28, 2) AS outgoings,
           sum(if(is_payment, amount, -amount))::DECIMAL(28, 2) AS net
    FROM movements GROUP BY ALL
)
SELECT *, (sum(net) OVER (PARTITION BY id_consorcio ORDER BY anio, semana))::DECIMAL(28, 2)
          AS running_net
FROM weeks
