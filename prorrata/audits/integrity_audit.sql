-- Every finding against a stored row.
-- uses: placed_payments
SELECT 'PAYMENT_INCOMPLETE' AS finding, id AS row_id FROM pago
WHERE fecha IS NULL OR importe IS NULL
UNION ALL
SELECT 'PAYMENT_NO_UNIT', id FROM placed_payments WHERE id_consorcio IS NULL
UNION ALL
SELECT 'PAYMENT_NO_STATEMENT', id FROM placed_payments
ANTI JOIN expensa USING (id_consorcio, anio, mes)
WHERE id_consorcio IS NOT NULL AND fecha IS NOT NULL
UNION ALL
SELECT 'UNIT_NO_HOLDER', id FROM unidad_funcional ANTI JOIN persona ON dni = dni_persona
UNION ALL
SELECT 'UNIT_NO_CONSORTIUM', id FROM unidad_funcional
WHERE id_consorcio NOT IN (SELECT id FROM consorcio)
UNION ALL
SELECT 'UNIT_NUMBER_REPEATED', id FROM unidad_funcional
QUALIFY count(nro_uf) OVER (PARTITION BY id_consorcio, nro_uf) > 1
UNION ALL
SELECT 'STATEMENT_REPEATED', id FROM expensa
QUALIFY count(*) OVER (PARTITION BY id_consorcio, anio, mes) > 1
UNION ALL
SELECT 'STATEMENT_NO_CHARGES', id FROM expensa WHERE id NOT IN (SELECT id_expensa FROM gasto)
UNION ALL
SELECT 'STATEMENT_BAD_DUE_DATES', id FROM expensa
WHERE coalesce(segunda_fecha_vto < primer_fecha_vto, true)
UNION ALL
SELECT 'CHARGE_NO_STATEMENT', id FROM gasto WHERE id_expensa NOT IN (SELECT id FROM expensa)
UNION ALL
SELECT 'CHARGE_NO_AMOUNT', id FROM gasto WHERE importe IS NULL
