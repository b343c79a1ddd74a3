-- The building with the most units.
SELECT id_consorcio FROM unidad_funcional GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
