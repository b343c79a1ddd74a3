-- Every statement split in whole cents by the largest remainders.
-- uses: placed_charges
WITH totals AS (
    SELECT id_expensa, id_consorcio, (coalesce(sum(importe), 0) * 100)::HUGEINT AS cents
    FROM placed_charges GROUP BY ALL
), weighed AS (
    SELECT id_expensa, u.id AS id_uf, cents, abs(cents) * (coeficiente * 100)::HUGEINT AS part,
           sum((coeficiente * 100)::HUGEINT) OVER (PARTITION BY id_expensa) AS weight
    FROM totals JOIN unidad_funcional u USING (id_consorcio) WHERE coeficiente > 0
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY id_expensa ORDER BY part % weight DESC, id_uf)
              <= abs(cents) - sum(part // weight) OVER (PARTITION BY id_expensa) AS extra_cent
    FROM weighed
)
SELECT id_expensa, id_uf,
       (sign(cents) * (part // weight + extra_cent::INT) * 0.01)::DECIMAL(28, 2) AS amount,
       extra_cent
FROM ranked
