-- The valid lines of the bank's files, marking the one that counts for each payment id.
WITH cut AS (
    SELECT id_linea, recibido, [trim(x, ' ') FOR x IN string_split(linea, ',')] AS f
    FROM archivo_pagos WHERE nro_linea > 1
), parsed AS (
    SELECT id_linea, recibido, try_cast(f[1] AS BIGINT) AS id, nullif(f[3], '') AS bank_key,
           try_strptime(f[2], ['%d/%m/%Y', '%Y-%m-%d'])::DATE AS fecha,
           try_cast(regexp_replace(f[4], '[ $]', '', 'g') AS DECIMAL(18, 2)) AS importe
    FROM cut
    WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]{1,18}')
      AND regexp_full_match(f[2], '\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d')
      AND regexp_full_match(regexp_replace(f[4], '[ $]', '', 'g'), '-?[0-9]{1,16}(\.[0-9]{2})?')
)
SELECT *, rank() OVER (PARTITION BY id ORDER BY recibido DESC, id_linea DESC) = 1 AS wins
FROM parsed WHERE fecha >= DATE '0001-01-01'
