-- The dues that change when the monthly files restate a billed month.
-- uses: winning_records, import_monthly_charges, building_months
WITH restated AS (
    SELECT id_consorcio, anio, mes, charged, extraordinary + coalesce(sum(importe), 0) AS recharged
    FROM winning_records
    JOIN building_months USING (id_consorcio, anio, mes)
    LEFT JOIN import_monthly_charges USING (id_consorcio, anio, mes)
    GROUP BY id_consorcio, anio, mes, charged, extraordinary
)
SELECT u.id AS id_uf, anio, mes, dni_persona,
       round(coalesce(charged * coeficiente * 0.01, 0), 2)::DECIMAL(28, 2) AS old_due,
       round(coalesce(recharged * coeficiente * 0.01, 0), 2)::DECIMAL(28, 2) AS new_due,
       (new_due - old_due)::DECIMAL(28, 2) AS adjustment
FROM restated JOIN unidad_funcional u USING (id_consorcio) WHERE adjustment <> 0
