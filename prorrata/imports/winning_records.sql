-- The last usable monthly record of each building and month.
-- uses: charge_records
SELECT id_consorcio, 2025 AS anio, mes, id_archivo, record_no
FROM charge_records WHERE tipo = 'servicios' AND id_consorcio IS NOT NULL AND mes IS NOT NULL
QUALIFY 1 = rank() OVER (PARTITION BY id_consorcio, mes ORDER BY id_archivo DESC, record_no DESC)
