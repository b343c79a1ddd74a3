-- Everyone with the lowest DNI that any chain of links reaches.
-- uses: contact_links
WITH RECURSIVE reaches (dni, other) AS (
    SELECT dni, dni FROM persona
    UNION
    SELECT dni, dni_b FROM reaches JOIN contact_links ON dni_a = other
), members AS (
    SELECT dni, min(other) AS group_id,
           (SELECT count(*) FROM unidad_funcional WHERE dni_persona = dni) AS units
    FROM reaches GROUP BY dni
)
SELECT dni, group_id, count(*) OVER w AS group_size, (sum(units) OVER w)::BIGINT AS group_units
FROM members WINDOW w AS (PARTITION BY group_id)
