-- The people table after all deliveries.
-- uses: import_people
SELECT * EXCLUDE (entrega, accion), entrega AS last_entrega,
       count(entrega) OVER (PARTITION BY dni) AS merges
FROM (FROM persona UNION ALL BY NAME FROM import_people)
QUALIFY rank() OVER (PARTITION BY dni ORDER BY entrega DESC NULLS LAST) = 1
