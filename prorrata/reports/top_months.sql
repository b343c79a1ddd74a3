-- The five highest months of 2025 in each list.
-- uses: month_movements
SELECT tipo,
       (rank() OVER (PARTITION BY tipo ORDER BY sum(importe) DESC NULLS LAST, mes))::INT AS puesto,
       anio, mes,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][mes] AS mes_nombre,
       sum(importe)::DECIMAL(28, 2) AS total, count(*) AS cantidad
FROM month_movements WHERE anio = 2025 GROUP BY tipo, anio, mes QUALIFY puesto <= 5
