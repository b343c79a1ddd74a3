-- Every payment at the rate in force on its date.
-- uses: daily_rates
SELECT id, fecha, importe, rate_date, rate,
       round(((importe::DECIMAL(28, 2) * 10000000)::HUGEINT // (rate * 10000)::HUGEINT) * 0.001,
             2)::DECIMAL(28, 2) AS importe_usd
FROM pago ASOF LEFT JOIN daily_rates ON fecha >= rate_date
