-- Each building's weekly collections after all payments.
-- uses: placed_payments
SELECT id_consorcio, anio, semana, count(*) AS payments,
       coalesce(sum(importe), 0)::DECIMAL(28, 2) AS collected,
       count(*) FILTER (recibido::DATE - fecha > 7) AS late_payments,
       coalesce(sum(importe) FILTER (recibido::DATE - fecha > 7), 0)::DECIMAL(28, 2) AS late_amount
FROM placed_payments WHERE id_consorcio IS NOT NULL AND fecha IS NOT NULL GROUP BY ALL
