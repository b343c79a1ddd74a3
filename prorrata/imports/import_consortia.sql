-- The action log of merging the register of buildings.
WITH cut AS (
    SELECT [nullif(trim(x, ' '), '') FOR x IN string_split(linea, ';')] AS f
    FROM archivo_maestros WHERE tipo = 'consorcios' AND nro_linea > 1
), versions AS (
    SELECT DISTINCT lower(f[1]) AS name_key, f[2] AS domicilio, f[3] AS cuit
    FROM cut WHERE len(f) = 3 AND f[1] IS NOT NULL
)
SELECT name_key, if(c.id IS NULL, 'INSERT', 'UPDATE') AS accion, c.id AS matched_id,
       v.domicilio, v.cuit
FROM versions v LEFT JOIN consorcio c ON lower(trim(c.nombre, ' ')) = name_key
QUALIFY count(*) OVER (PARTITION BY name_key) = 1
