-- Every element of the charge files that are valid JSON arrays, with its building and month.
-- uses: unique_names
WITH arrays AS (
    SELECT id_archivo, tipo,
           CASE WHEN json_valid(contenido) THEN json_extract(contenido, '$[*]') END AS items
    FROM archivo_gastos
), elements AS (
    SELECT id_archivo, tipo, generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS item
    FROM arrays
)
SELECT elements.*, id_consorcio,
       list_position(
           ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto',
            'septiembre', 'octubre', 'noviembre', 'diciembre'],
           lower(trim(item ->> 'Mes', ' '))) AS mes
FROM elements LEFT JOIN unique_names ON name_key = lower(trim(item ->> 'Nombre del consorcio', ' '))
