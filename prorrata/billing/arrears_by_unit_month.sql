-- Each unit's late fee per billed month.
-- uses: unit_months
SELECT id_uf, anio, mes, due, paid,
       round(if(paid = 0, 0.05 * due,
                (if(first_paid BETWEEN first_due + 1 AND second_due, 0.02, 0.00)
                 + if(last_paid > second_due, 0.05, 0.00)) * (due - paid)),
             2)::DECIMAL(28, 2) AS late_fee,
       (due - paid + late_fee)::DECIMAL(28, 2) AS total_pending
FROM unit_months
