-- Payments without a known unit, against the open dues of the same month and amount.
-- uses: placed_payments, unit_months
WITH unassigned AS (
    SELECT id, anio, mes, importe, count(*) OVER (PARTITION BY anio, mes, importe) - 1 AS rivals
    FROM placed_payments WHERE id_consorcio IS NULL AND fecha IS NOT NULL AND importe > 0
), open_dues AS (
    SELECT id_uf, anio, mes, due AS importe FROM unit_months
    ANTI JOIN (FROM placed_payments WHERE importe > 0) USING (id_uf, anio, mes)
)
SELECT id, count(id_uf) AS candidates, rivals,
       if(candidates = 1 AND rivals = 0, min(id_uf), NULL) AS suggested_uf
FROM unassigned LEFT JOIN open_dues USING (anio, mes, importe) GROUP BY id, rivals
