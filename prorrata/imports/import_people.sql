-- The action log of merging the people files.
-- uses: people_lines
WITH kept AS (
    SELECT *, [
        array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(
            lower(trim(regexp_replace(part, '\s+', ' ', 'g'), ' ')), ' ')], ' ')
        FOR part IN [nombre, apellido]] AS normalised
    FROM people_lines WHERE same_number = 1 AND email_ok
)
SELECT entrega,
       CASE WHEN number IN (SELECT dni FROM persona)
              OR EXISTS (FROM kept o WHERE o.number = k.number AND o.entrega < k.entrega)
            THEN 'UPDATE' ELSE 'INSERT' END AS accion,
       number::BIGINT AS dni, normalised[1] AS nombre, normalised[2] AS apellido,
       replace(lower(email), ' ', '') AS email, trim(telefono, ' ') AS nro_telefono,
       trim(cvu_cbu, ' ')[:22] AS cvu_o_cbu, (NOT tenant)::INT AS id_tipo_persona
FROM kept k
