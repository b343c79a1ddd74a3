-- What each payment pays of each due, oldest first.
-- uses: unit_months
WITH dues AS (
    SELECT *, sum(due) OVER (PARTITION BY id_uf ORDER BY month_start) AS owed
    FROM unit_months WHERE due > 0
), payments AS (
    SELECT *, sum(importe) OVER (PARTITION BY id_uf ORDER BY fecha, id) AS received
    FROM pago WHERE importe > 0 AND fecha IS NOT NULL
)
SELECT id AS id_pago, anio, mes, id_uf,
       (least(owed, received) - greatest(owed - due, received - importe))::DECIMAL(28, 2)
           AS applied,
       received >= owed AS settles
FROM payments JOIN dues USING (id_uf) WHERE applied > 0
