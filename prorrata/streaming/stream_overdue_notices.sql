-- The dues that had not arrived in full by their deadline.
-- uses: unit_months, placed_payments
WITH settled AS (
    SELECT id_uf, anio, mes, second_due + 3 AS deadline, due,
           coalesce(sum(importe) FILTER (recibido::DATE <= second_due + 3), 0)::DECIMAL(28, 2)
               AS paid
    FROM unit_months LEFT JOIN placed_payments USING (id_uf, anio, mes)
    GROUP BY id_uf, anio, mes, second_due, due
)
SELECT *, (due - paid)::DECIMAL(28, 2) AS shortfall FROM settled
WHERE due > 0 AND due > paid AND deadline < (SELECT max(recibido)::DATE FROM pago)
