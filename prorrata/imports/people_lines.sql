-- The seven-field lines of the people files, with how often their DNI occurs in the delivery.
WITH cut AS (
    SELECT id_linea, entrega, [nullif(x, '') FOR x IN string_split(linea, ';')] AS f
    FROM archivo_personas WHERE nro_linea > 1
), fields AS (
    SELECT id_linea, entrega, f[1] AS nombre, f[2] AS apellido, f[3] AS dni, f[4] AS email,
           f[5] AS telefono, f[6] AS cvu_cbu,
           coalesce(regexp_full_match(f[7], ' *\+?0*1 *'), false) AS tenant,
           if(regexp_full_match(f[3], ' *[+-]?[0-9]+ *'), try_cast(f[3] AS INT), NULL) AS number,
           regexp_full_match(f[4], '(?s).+@.+\..+') AS email_ok
    FROM cut WHERE len(f) = 7
)
SELECT *, count(number) OVER (PARTITION BY entrega, number) AS same_number,
       count(number) OVER (PARTITION BY entrega, trim(dni, ' ')) AS same_spelling
FROM fields
