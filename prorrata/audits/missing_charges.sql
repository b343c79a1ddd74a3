-- The categories that a statement lacks although an earlier and a later month have them.
-- uses: category_amounts
WITH slots AS (
    SELECT min(id) AS id_expensa, category, id_consorcio, anio, mes, anio * 12 + mes AS slot
    FROM expensa
    JOIN (SELECT DISTINCT id_consorcio, category FROM category_amounts) USING (id_consorcio)
    GROUP BY ALL
), gaps AS (
    SELECT s.*, b.month_no - a.month_no AS length,
           (a.amount * 100)::HUGEINT * (b.month_no - slot)
           + (b.amount * 100)::HUGEINT * (slot - a.month_no) AS weighted_cents
    FROM slots s
    ASOF JOIN category_amounts a
      ON a.id_consorcio = s.id_consorcio AND a.category = s.category AND slot >= a.month_no
    ASOF JOIN category_amounts b
      ON b.id_consorcio = s.id_consorcio AND b.category = s.category AND slot <= b.month_no
    WHERE a.month_no < b.month_no AND a.amount + b.amount > 0
)
SELECT id_expensa, category, id_consorcio, anio, mes,
       (((2 * abs(weighted_cents) + length) // (2 * length))::DECIMAL(30, 0) * 0.01
        * sign(weighted_cents))::DECIMAL(28, 2) AS expected
FROM gaps
