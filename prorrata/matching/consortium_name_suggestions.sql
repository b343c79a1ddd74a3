-- The nearest building for each unknown name, by trying them all. The distance function counts
-- bytes, so the characters in use are first mapped to single bytes.
-- uses: holder_lines
WITH stored AS (
    SELECT id, lower(trim(nombre, ' ')) AS name_key FROM consorcio WHERE name_key <> ''
), named (name_key) AS (
    SELECT lower(f[2]) FROM holder_lines WHERE len(f) = 5
    UNION ALL
    SELECT lower(trim(split_part(linea, chr(9), 1), ' ')) FROM archivo_maestros
    WHERE tipo = 'unidades' AND nro_linea > 1 AND len(string_split(linea, chr(9))) = 5
), unknown AS (
    SELECT name_key, count(*) AS line_count FROM named ANTI JOIN stored USING (name_key)
    WHERE name_key <> '' GROUP BY name_key
), names AS (
    SELECT name_key FROM stored UNION SELECT name_key FROM unknown
), encoded AS (
    SELECT name_key, translate(
        name_key,
        (SELECT string_agg(DISTINCT c, '')
         FROM (SELECT unnest(string_split(name_key, '')) AS c FROM names)),
        array_to_string([chr(n::INT) FOR n IN range(1, 128)], '')) AS bytes
    FROM names
), nearest AS (
    SELECT u.name_key, s.id, levenshtein(u.bytes, s.bytes)::INT AS distance
    FROM (FROM unknown JOIN encoded USING (name_key)) u
    JOIN (FROM stored JOIN encoded USING (name_key)) s ON levenshtein(u.bytes, s.bytes) <= 2
    QUALIFY rank() OVER (PARTITION BY u.name_key ORDER BY distance) = 1
)
SELECT name_key, line_count, min(id) AS suggested_id, min(distance) AS distance, count(id) AS tied
FROM unknown LEFT JOIN nearest USING (name_key) GROUP BY ALL
