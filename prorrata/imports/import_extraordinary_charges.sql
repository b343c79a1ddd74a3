-- The status of every record of the installment files.
-- uses: charge_records, charge_values
WITH parsed AS (
    SELECT id_archivo, record_no, id_consorcio, mes, amount,
           nullif(trim(item ->> 'Detalle', ' '), '') AS detail,
           try_cast(regexp_extract(item ->> 'Cuota actual', '^ *([0-9]{1,9}) *$', 1) AS INT) AS k,
           try_cast(regexp_extract(item ->> 'Total cuotas', '^ *([0-9]{1,9}) *$', 1) AS INT) AS n
    FROM charge_records r
    LEFT JOIN (FROM charge_values WHERE json_key = 'Importe') USING (id_archivo, record_no)
    WHERE r.tipo = 'extraordinarios'
), usable AS (
    SELECT *, (SELECT min(id) FROM expensa e
               WHERE e.id_consorcio = p.id_consorcio AND e.anio = 2025 AND e.mes = p.mes) AS target,
           rank() OVER (PARTITION BY id_consorcio, mes, k, detail
                        ORDER BY id_archivo, record_no) AS sending
    FROM parsed p
    WHERE id_consorcio IS NOT NULL AND mes IS NOT NULL AND amount IS NOT NULL
      AND detail IS NOT NULL AND k BETWEEN 1 AND n
)
SELECT id_archivo, record_no,
       CASE WHEN u.sending IS NULL THEN 'INVALID'
            WHEN u.target IS NULL THEN 'NO_STATEMENT'
            WHEN u.sending > 1 OR EXISTS (
                FROM gasto g WHERE g.id_expensa = u.target AND g.id_tipo_gasto = 1
                AND g.cuota_actual = u.k AND trim(g.concepto, ' ') = u.detail) THEN 'REPEATED'
            ELSE 'LOADED' END AS status,
       u.target AS id_expensa, u.amount AS importe, u.k AS cuota_actual, u.n AS total_cuotas
FROM parsed LEFT JOIN usable u USING (id_archivo, record_no)
