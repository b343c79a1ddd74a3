-- The charges that repeat an earlier one of the same building and month.
-- uses: placed_charges
SELECT id,
       min(id) OVER (PARTITION BY id_consorcio, anio, mes, id_tipo_gasto, importe,
                     upper(trim(concepto, ' ')), cuota_actual, total_cuotas) AS original_id,
       id_consorcio, anio, mes, concepto, importe
FROM placed_charges WHERE importe <> 0 QUALIFY id > original_id
