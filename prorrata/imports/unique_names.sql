-- The names that exactly one building has.
SELECT lower(trim(nombre, ' ')) AS name_key, min(id) AS id_consorcio
FROM consorcio WHERE trim(nombre, ' ') <> '' GROUP BY 1 HAVING count(*) = 1
