-- Each building's five highest months of 2024 in each list.
-- uses: month_movements
SELECT id_consorcio, tipo,
       (rank() OVER (PARTITION BY id_consorcio, tipo
                     ORDER BY sum(importe) DESC NULLS LAST, mes))::INT AS puesto,
       mes, sum(importe)::DECIMAL(28, 2) AS total, count(*) AS cantidad
FROM month_movements WHERE anio = 2024 GROUP BY id_consorcio, tipo, mes QUALIFY puesto <= 5
