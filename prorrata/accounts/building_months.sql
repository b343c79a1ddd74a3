-- What each building billed in each month that has a statement.
SELECT e.id_consorcio, e.anio, e.mes, make_date(e.anio, e.mes, 1) AS month_start,
       coalesce(sum(g.importe), 0) AS charged,
       coalesce(sum(g.importe) FILTER (g.id_tipo_gasto = 0), 0) AS ordinary,
       coalesce(sum(g.importe) FILTER (g.id_tipo_gasto = 1), 0) AS extraordinary,
       count(g.id) AS charges,
       min(e.primer_fecha_vto) AS first_due,
       min(e.segunda_fecha_vto) AS second_due
FROM expensa e LEFT JOIN gasto g ON g.id_expensa = e.id
GROUP BY e.id_consorcio, e.anio, e.mes
