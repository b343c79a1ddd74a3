-- The dollars lost between the first due date and the payment.
-- uses: placed_payments, building_months, payments_in_dollars, daily_rates
WITH late AS (
    SELECT id_consorcio, anio, p.importe, first_due, importe_usd
    FROM placed_payments p
    JOIN building_months USING (id_consorcio, anio, mes)
    JOIN payments_in_dollars USING (id)
    WHERE p.importe > 0 AND p.fecha > first_due
), losses AS (
    SELECT *, round(((importe::DECIMAL(28, 2) * 10000000)::HUGEINT // (rate * 10000)::HUGEINT)
                    * 0.001, 2) - importe_usd AS loss
    FROM late ASOF LEFT JOIN daily_rates ON first_due >= rate_date
)
SELECT id_consorcio, anio, count(*) AS late_payments, sum(importe)::DECIMAL(28, 2) AS late_amount,
       count(*) - count(loss) AS unpriced, coalesce(sum(loss), 0)::DECIMAL(28, 2) AS loss_usd
FROM losses GROUP BY ALL
