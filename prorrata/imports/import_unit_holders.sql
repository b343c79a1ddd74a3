-- The status of every line of the holder files.
-- uses: holder_lines, unique_names
WITH named AS (
    SELECT id_linea, len(f) = 5 AS well_formed, f[1] AS bank_key, id_consorcio,
           if(regexp_full_match(f[3], '[0-9]{1,9}'), try_cast(f[3] AS INT), NULL) AS nro_uf
    FROM holder_lines LEFT JOIN unique_names ON name_key = if(len(f) = 5, lower(f[2]), NULL)
), resolved AS (
    SELECT id_linea, well_formed,
           (SELECT min(id) FROM unidad_funcional u
            WHERE u.id_consorcio = n.id_consorcio AND u.nro_uf = n.nro_uf) AS id_uf,
           (SELECT if(count(*) = 1, min(dni), NULL) FROM persona
            WHERE trim(cvu_o_cbu, ' ') = bank_key) AS person
    FROM named n
)
SELECT id_linea,
       CASE WHEN NOT well_formed THEN 'MALFORMED'
            WHEN id_uf IS NULL THEN 'NO_UNIT'
            WHEN person IS NULL THEN 'NO_PERSON'
            WHEN count(DISTINCT person) OVER (PARTITION BY id_uf) > 1 THEN 'CONFLICT'
            ELSE 'LINKED' END AS status,
       id_uf, if(id_uf IS NULL, NULL, person) AS dni
FROM resolved
