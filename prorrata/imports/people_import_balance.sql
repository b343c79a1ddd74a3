-- What became of the lines of each delivery.
-- uses: people_lines, people_rejects, import_people
WITH fates AS (
    SELECT a.entrega,
           CASE WHEN a.nro_linea = 1 THEN NULL
                WHEN l.id_linea IS NULL THEN 'malformed'
                WHEN a.id_linea IN (SELECT id_linea FROM people_rejects) THEN 'logged'
                WHEN l.same_number > 1 THEN 'duplicate'
                WHEN l.email IS NULL THEN 'no email'
                ELSE i.accion END AS fate
    FROM archivo_personas a
    LEFT JOIN people_lines l ON l.id_linea = a.id_linea
    LEFT JOIN import_people i ON i.entrega = l.entrega AND i.dni = l.number
)
SELECT entrega, count(fate) AS data_lines,
       count(*) FILTER (fate = 'malformed') AS malformed,
       count(*) FILTER (fate = 'logged') AS logged,
       count(*) FILTER (fate = 'duplicate') AS silent_duplicates,
       count(*) FILTER (fate = 'no email') AS silent_no_email,
       count(*) FILTER (fate = 'INSERT') AS inserted,
       count(*) FILTER (fate = 'UPDATE') AS updated
FROM fates GROUP BY entrega
