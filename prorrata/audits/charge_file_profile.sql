-- The keys and money styles of the monthly charge files.
-- uses: charge_values
SELECT json_key,
       CASE WHEN value_type = 'NULL' THEN 'MISSING'
            WHEN value_type <> 'VARCHAR' OR amount IS NULL THEN 'UNREADABLE'
            WHEN bare[-3] = '.' THEN 'POINT'
            WHEN bare[-3] = ',' THEN 'COMMA'
            ELSE 'WHOLE' END AS style,
       known, count(*) AS occurrences, count(DISTINCT id_archivo) AS files,
       (sum(amount) FILTER (value_type = 'VARCHAR'))::DECIMAL(28, 2) AS total
FROM charge_values
WHERE tipo = 'servicios' AND json_key NOT IN ('_id', 'Nombre del consorcio', 'Mes')
GROUP BY ALL
