-- Every payment with its building, month and calendar week, where it has them.
SELECT p.*, u.id_consorcio, year(p.fecha)::INT AS anio, month(p.fecha)::INT AS mes,
       strftime(p.fecha, '%U')::INT + (dayofweek(date_trunc('year', p.fecha)) <> 0)::INT AS semana
FROM pago p LEFT JOIN unidad_funcional u ON u.id = p.id_uf
