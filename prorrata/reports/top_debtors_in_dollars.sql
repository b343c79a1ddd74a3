-- The top debtors at the latest rate.
-- uses: top_debtors, daily_rates
WITH converted AS (
    SELECT *, [
        round(((pesos * 100000000)::HUGEINT // (rate * 100000)::HUGEINT) * 0.001, 2)::DECIMAL(28, 2)
        FOR pesos IN [pendiente_expensa, morosidad_calculada, total_pendiente]] AS dollars
    FROM top_debtors LEFT JOIN (FROM daily_rates ORDER BY rate_date DESC LIMIT 1) ON true
)
SELECT puesto, id_uf, dni, anio, mes, total_pendiente, rate_date, rate,
       dollars[1] AS pendiente_expensa_usd, dollars[2] AS morosidad_usd,
       dollars[3] AS total_pendiente_usd
FROM converted
