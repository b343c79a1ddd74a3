-- Each building's three largest late fees of June 2025.
-- uses: statement_debts
SELECT id_consorcio,
       (rank() OVER (PARTITION BY id_consorcio
           ORDER BY morosidad_calculada DESC NULLS LAST, id_uf, id_expensa))::INT AS puesto,
       id_uf, id_expensa, dni, pendiente_expensa, morosidad_calculada, total_pendiente
FROM statement_debts WHERE scope = 'month' AND anio = 2025 AND mes = 6 QUALIFY puesto <= 3
