-- The progress of every plan of installments.
-- uses: placed_charges
SELECT min(id) AS first_charge_id, id_consorcio, trim(concepto, ' ') AS concepto, total_cuotas,
       max(cuota_actual) AS last_installment,
       (max(cuota_actual) - count(DISTINCT cuota_actual))::INT AS skipped,
       count(*) - count(DISTINCT cuota_actual) AS repeated,
       total_cuotas - max(cuota_actual) AS remaining,
       coalesce(sum(importe), 0)::DECIMAL(28, 2) AS billed
FROM placed_charges
WHERE id_tipo_gasto = 1 AND concepto IS NOT NULL AND cuota_actual BETWEEN 1 AND total_cuotas
GROUP BY 2, 3, 4, anio * 12 + mes - cuota_actual
