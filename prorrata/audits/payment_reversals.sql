-- Each negative payment with the latest equal payment after which all others have cancelled out.
WITH movements AS (
    SELECT *, row_number() OVER w AS place, sum(sign(importe)) OVER w AS standing
    FROM pago WHERE id_uf IS NOT NULL AND fecha IS NOT NULL
    WINDOW w AS (PARTITION BY id_uf, abs(importe) ORDER BY fecha, importe DESC, id)
), pairs AS (
    SELECT r.id, arg_max(p.id, p.place) AS reversed_id, min(r.fecha - p.fecha)::INT AS days_later
    FROM movements r JOIN movements p
      ON p.id_uf = r.id_uf AND p.importe = -r.importe AND p.place < r.place
     AND p.standing = r.standing + 1
    WHERE r.importe < 0 GROUP BY r.id
)
SELECT id, id_uf, fecha, importe, reversed_id, days_later
FROM pago LEFT JOIN pairs USING (id) WHERE importe < 0
