-- Every payment that arrived after an equal one.
SELECT id, id_uf, fecha, importe, first(id) OVER w AS original_id, row_number() OVER w AS copy_no,
       (recibido::DATE - first(recibido::DATE) OVER w)::INT AS days_later
FROM pago WHERE id_uf IS NOT NULL AND fecha IS NOT NULL AND importe > 0
WINDOW w AS (PARTITION BY id_uf, fecha, importe ORDER BY recibido, id) QUALIFY copy_no > 1
