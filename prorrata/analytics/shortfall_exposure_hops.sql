-- Each building's distance, over shared holders, to the nearest short building.
-- uses: placed_payments, placed_charges
WITH RECURSIVE holdings AS (
    SELECT DISTINCT id_consorcio, dni_persona FROM unidad_funcional
    WHERE id_consorcio IN (SELECT id FROM consorcio)
), totals AS (
    SELECT id, (SELECT sum(importe) FROM placed_charges WHERE id_consorcio = c.id) AS charged,
           (SELECT sum(importe) FROM placed_payments WHERE id_consorcio = c.id) AS paid
    FROM consorcio c
), reached (id_consorcio, hops, nearest_short) USING KEY (id_consorcio) AS (
    SELECT id, 0, id FROM totals WHERE charged > 0 AND coalesce(paid, 0) < 0.95 * charged
    UNION ALL
    SELECT b.id_consorcio, min(r.hops) + 1, min(r.nearest_short)
    FROM reached r
    JOIN holdings a ON a.id_consorcio = r.id_consorcio
    JOIN holdings b ON b.dni_persona = a.dni_persona
    WHERE b.id_consorcio NOT IN (SELECT id_consorcio FROM recurring.reached)
    GROUP BY b.id_consorcio
)
SELECT id AS id_consorcio, hops, nearest_short
FROM consorcio LEFT JOIN reached ON reached.id_consorcio = id
