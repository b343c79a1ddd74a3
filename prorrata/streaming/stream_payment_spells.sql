-- Each unit's spells of payments at most 45 days apart.
WITH gaps AS (
    SELECT *, fecha - lag(fecha) OVER (PARTITION BY id_uf ORDER BY fecha, id) AS gap
    FROM pago WHERE id_uf IS NOT NULL AND fecha IS NOT NULL AND importe > 0
), numbered AS (
    SELECT *, count(*) FILTER (gap > 45) OVER (PARTITION BY id_uf ORDER BY fecha, id) AS spell
    FROM gaps
)
SELECT id_uf, min(fecha) AS first_date, max(fecha) AS last_date, count(*) AS payments,
       sum(importe)::DECIMAL(28, 2) AS amount
FROM numbered GROUP BY id_uf, spell
