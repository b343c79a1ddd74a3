-- The data lines of the holder files, cut into trimmed fields.
SELECT id_linea, [nullif(trim(x, ' '), '') FOR x IN string_split(linea, '|')] AS f
FROM archivo_vinculos WHERE nro_linea > 1
