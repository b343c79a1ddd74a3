-- The lines whose bank key ends in seven zeros, with the people it may belong to.
-- uses: holder_lines
WITH accounts AS (
    SELECT dni, trim(cvu_o_cbu, ' ') AS bank_key FROM persona WHERE cvu_o_cbu IS NOT NULL
)
SELECT id_linea, f[1] AS rounded_key, count(dni) AS candidates,
       if(candidates = 1, min(dni), NULL) AS dni,
       if(candidates = 1, min(bank_key), NULL) AS full_key
FROM holder_lines LEFT JOIN accounts ON bank_key[:15] = f[1][:15]
WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]{15}0{7}')
  AND f[1] NOT IN (SELECT bank_key FROM accounts)
GROUP BY id_linea, rounded_key
