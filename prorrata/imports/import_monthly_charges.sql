-- The ordinary charges that the monthly files bring.
-- uses: winning_records, charge_values
SELECT id_consorcio, anio, mes, json_key AS concepto, amount AS importe,
       NOT EXISTS (FROM expensa e WHERE e.id_consorcio = w.id_consorcio
                   AND e.anio = w.anio AND e.mes = w.mes) AS new_statement
FROM winning_records w JOIN charge_values USING (id_archivo, record_no)
WHERE known AND amount IS NOT NULL
