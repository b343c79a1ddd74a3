-- Each unit's due and its payments in every billed month of its building.
-- uses: building_months
SELECT u.id AS id_uf, u.dni_persona, b.id_consorcio, b.anio, b.mes, b.month_start,
       b.first_due, b.second_due,
       round(coalesce(b.charged * u.coeficiente * 0.01, 0), 2)::DECIMAL(28, 2) AS due,
       coalesce(p.paid, 0)::DECIMAL(28, 2) AS paid, p.first_paid, p.last_paid
FROM unidad_funcional u
JOIN building_months b ON b.id_consorcio = u.id_consorcio
LEFT JOIN (
    SELECT id_uf, date_trunc('month', fecha)::DATE AS month_start,
           sum(importe) AS paid, min(fecha) AS first_paid, max(fecha) AS last_paid
    FROM pago GROUP BY ALL
) p ON p.id_uf = u.id AND p.month_start = b.month_start
