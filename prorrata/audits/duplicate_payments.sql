-- Payments within three days of an equal one of the same unit.
WITH linked AS (
    SELECT id, id_uf, fecha, importe, lag(id) OVER w AS previous_id,
           (fecha - lag(fecha) OVER w)::INT AS days_apart
    FROM pago WHERE id_uf IS NOT NULL AND fecha IS NOT NULL AND importe > 0
    WINDOW w AS (PARTITION BY id_uf, importe ORDER BY fecha, id)
)
SELECT *, last_value(if(days_apart <= 3, NULL, id) IGNORE NULLS)
          OVER (PARTITION BY id_uf, importe ORDER BY fecha, id) AS original_id
FROM linked QUALIFY days_apart <= 3
