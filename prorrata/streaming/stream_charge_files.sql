-- Each building's monthly total after all charge files.
-- uses: charge_records, charge_values
WITH records AS (
    SELECT id_consorcio, mes, id_archivo, record_no, (count(amount) FILTER (known))::INT AS charges,
           coalesce(sum(amount) FILTER (known), 0)::DECIMAL(28, 2) AS total
    FROM charge_records JOIN charge_values USING (id_archivo, record_no, tipo)
    WHERE tipo = 'servicios' AND id_consorcio IS NOT NULL AND mes IS NOT NULL GROUP BY ALL
)
SELECT id_consorcio, 2025 AS anio, mes, id_archivo, charges, total, count(*) OVER w AS versions,
       (total - first(total) OVER w)::DECIMAL(28, 2) AS total_change
FROM records WINDOW w AS (PARTITION BY id_consorcio, mes ORDER BY id_archivo, record_no)
QUALIFY lead(id_archivo) OVER w IS NULL
