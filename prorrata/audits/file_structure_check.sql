-- The faulty lines of every delimited file.
WITH lines (kind, archivo, nro_linea, linea, surplus) AS (
    SELECT 'personas', archivo, nro_linea, linea, len(string_split(linea, ';')) - 7
    FROM archivo_personas
    UNION ALL
    SELECT tipo, archivo, nro_linea, linea,
           if(tipo = 'consorcios', len(string_split(linea, ';')) - 3,
              len(string_split(linea, chr(9))) - 5)
    FROM archivo_maestros
    UNION ALL
    SELECT 'vinculos', archivo, nro_linea, linea, len(string_split(linea, '|')) - 5
    FROM archivo_vinculos
    UNION ALL
    SELECT 'pagos', archivo, nro_linea, linea, len(string_split(linea, ',')) - 4 FROM archivo_pagos
), marked AS (
    SELECT *, nro_linea > 1 AS is_data, regexp_full_match(linea, ' *') AS blank FROM lines
)
SELECT kind, archivo, count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND blank) AS empty_lines,
       count(*) FILTER (is_data AND NOT blank AND surplus < 0) AS short_lines,
       count(*) FILTER (is_data AND NOT blank AND surplus > 0) AS long_lines,
       min(nro_linea) FILTER (is_data AND (blank OR surplus <> 0)) AS first_bad_line,
       data_lines - count(DISTINCT linea) FILTER (is_data) AS repeated_lines
FROM marked GROUP BY kind, archivo
