-- The versions of each person's contact and bank data.
-- uses: import_people
WITH states AS (
    SELECT *, to_json([email, nro_telefono, cvu_o_cbu, id_tipo_persona::TEXT])::TEXT AS details
    FROM (FROM persona UNION ALL BY NAME FROM import_people)
), versions AS (
    FROM states
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY dni ORDER BY entrega NULLS FIRST)
)
SELECT dni, (row_number() OVER w)::INT AS version_no, entrega AS from_entrega,
       lead(entrega) OVER w AS to_entrega, email, nro_telefono, cvu_o_cbu, id_tipo_persona
FROM versions WINDOW w AS (PARTITION BY dni ORDER BY entrega NULLS FIRST)
