-- The months skipped between two statements, with their payments.
-- uses: building_months, placed_payments
WITH gaps AS (
    SELECT id_consorcio, (month_start + INTERVAL 1 MONTH)::DATE AS first_month,
           (lead(month_start) OVER (PARTITION BY id_consorcio ORDER BY month_start)
            - INTERVAL 1 MONTH)::DATE AS last_month
    FROM building_months QUALIFY first_month <= last_month
)
SELECT g.id_consorcio, first_month, last_month,
       date_diff('month', first_month, last_month)::INT + 1 AS months,
       count(p.id) AS payments, coalesce(sum(importe), 0)::DECIMAL(28, 2) AS amount
FROM gaps g LEFT JOIN placed_payments p
  ON p.id_consorcio = g.id_consorcio AND fecha BETWEEN first_month AND last_day(last_month)
GROUP BY ALL
