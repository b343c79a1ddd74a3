-- The three largest late fees over all months.
-- uses: statement_debts
SELECT (rank() OVER (
           ORDER BY morosidad_calculada DESC NULLS LAST, id_uf, anio, mes, id_expensa
       ))::INT AS puesto,
       id_uf, dni, nombre, apellido, email, nro_telefono, anio, mes,
       pendiente_expensa, morosidad_calculada, total_pendiente
FROM statement_debts JOIN persona USING (dni) WHERE scope = 'all' QUALIFY puesto <= 3
