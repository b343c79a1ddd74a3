-- All holders ranked by what they owe.
-- uses: unit_months
WITH units AS (
    SELECT dni_persona AS dni, id_consorcio,
           (SELECT coalesce(sum(due), 0) FROM unit_months WHERE id_uf = u.id)
           - (SELECT coalesce(sum(importe), 0) FROM pago WHERE id_uf = u.id) AS debt
    FROM unidad_funcional u WHERE dni_persona IN (SELECT dni FROM persona)
), holders AS (
    SELECT dni, count(*) AS units, count(DISTINCT id_consorcio) AS consortia,
           sum(debt)::DECIMAL(28, 2) AS balance, sum(greatest(debt, 0))::DECIMAL(28, 2) AS owed
    FROM units GROUP BY dni
)
SELECT *, rank() OVER (ORDER BY owed DESC) AS debt_rank,
       (sum(owed) OVER (ORDER BY owed DESC))::DOUBLE / nullif(sum(owed) OVER (), 0)
           AS cumulative_share
FROM holders
