-- Each charge, and each payment once per statement of its month, under the list it counts for.
-- uses: placed_payments, placed_charges
SELECT 'MAYORES_GASTOS' AS tipo, id_consorcio, anio, mes, importe FROM placed_charges
UNION ALL
SELECT 'MAYORES_INGRESOS', id_consorcio, anio, mes, importe
FROM placed_payments JOIN expensa USING (id_consorcio, anio, mes)
