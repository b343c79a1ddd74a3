-- Each line of the people files under every rule that it breaks.
-- uses: people_lines
SELECT * FROM (
    SELECT id_linea,
           unnest([
               CASE WHEN same_spelling > 1 THEN 'DNI duplicado'
                    WHEN coalesce(trim(dni, ' '), '') = '' THEN 'DNI nulo/vacío'
                    WHEN number IS NULL THEN 'DNI no numérico' END,
               CASE WHEN NOT email_ok THEN 'Email inválido' END
           ]) AS tipo_error,
           entrega, dni, nombre, apellido, email, telefono, cvu_cbu
    FROM people_lines
) WHERE tipo_error IS NOT NULL
