-- Every key of every charge record, with its value read as an amount.
-- uses: charge_records
WITH entries AS (
    SELECT *, unnest(json_keys(item)) AS json_key FROM charge_records
), texts AS (
    SELECT *, json_type(item -> json_key) AS value_type,
           regexp_replace(item ->> json_key, '[ $]', '', 'g') AS bare
    FROM entries
)
SELECT id_archivo, record_no, tipo, json_key, value_type, bare,
       json_key IN ('BANCARIOS', 'LIMPIEZA', 'ADMINISTRACION', 'SEGUROS', 'GASTOS GENERALES',
                    'SERVICIOS PUBLICOS-Agua', 'SERVICIOS PUBLICOS-Luz') AS known,
       CASE WHEN value_type = 'VARCHAR'
             AND regexp_full_match(bare, '-?[0-9]+([.,][0-9]{3})*([.,][0-9]{2})?') THEN try_cast(
           try_cast(regexp_replace(bare, '[.,]', '', 'g') AS DECIMAL(30, 0))
           * if(regexp_matches(bare, '[.,][0-9]{2}$'), 0.01, 1.00) AS DECIMAL(18, 2))
       END AS amount
FROM texts
