-- The action log of merging the unit files.
-- uses: unique_names
WITH cut AS (
    SELECT [nullif(trim(x, ' '), '') FOR x IN string_split(linea, chr(9))] AS f
    FROM archivo_maestros WHERE tipo = 'unidades' AND nro_linea > 1
), versions AS (
    SELECT DISTINCT id_consorcio, try_cast(f[2] AS INT) AS nro_uf, f[3] AS piso, f[4] AS depto,
           try_cast(replace(f[5], ',', '.') AS DECIMAL(5, 2)) AS coeficiente
    FROM cut JOIN unique_names ON name_key = lower(f[1])
    WHERE len(f) = 5 AND regexp_full_match(f[2], '[0-9]{1,9}')
      AND regexp_full_match(f[5], '[0-9]{1,3}([.,][0-9]{1,2})?')
), loaded AS (
    SELECT *, (SELECT min(id) FROM unidad_funcional u
               WHERE u.id_consorcio = v.id_consorcio AND u.nro_uf = v.nro_uf) AS matched_id
    FROM versions v WHERE coeficiente <= 100
    QUALIFY count(*) OVER (PARTITION BY id_consorcio, nro_uf) = 1
)
SELECT id_consorcio, nro_uf, if(matched_id IS NULL, 'INSERT', 'UPDATE') AS accion, matched_id,
       piso, depto, coeficiente
FROM loaded
