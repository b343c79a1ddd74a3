-- Each period's totals after the first and after the last of three loads.
SELECT coalesce(strftime(fecha, '%Y-%m'), 'undated') AS period,
       count(*) FILTER (load_no = 0) AS rows_before,
       coalesce(sum(importe) FILTER (load_no = 0), 0)::DECIMAL(28, 2) AS amount_before,
       count(*) AS rows_after, coalesce(sum(importe), 0)::DECIMAL(28, 2) AS amount_after,
       count(DISTINCT nullif(load_no, 0))::INT AS refreshes
FROM (SELECT *, (recibido >= DATE '2025-07-01')::INT + (recibido >= DATE '2025-09-01')::INT
                AS load_no FROM pago)
GROUP BY period
