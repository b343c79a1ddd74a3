-- The units whose holder the files change, with their balances.
-- uses: import_unit_holders, unit_months
SELECT u.id AS id_uf, id_consorcio, nro_uf, dni_persona AS from_dni, dni AS to_dni,
       ((SELECT coalesce(sum(due), 0) FROM unit_months m WHERE m.id_uf = u.id)
        - (SELECT coalesce(sum(importe), 0) FROM pago p WHERE p.id_uf = u.id))::DECIMAL(28, 2)
           AS balance,
       (SELECT max(fecha) FROM pago p WHERE p.id_uf = u.id) AS last_paid
FROM unidad_funcional u
JOIN (SELECT DISTINCT id_uf AS id, dni FROM import_unit_holders WHERE status = 'LINKED') USING (id)
WHERE dni IS DISTINCT FROM dni_persona
