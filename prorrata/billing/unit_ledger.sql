-- Every unit's entries with its running balance.
-- uses: unit_months
WITH entries (id_uf, entry_date, kind, id_pago, amount) AS (
    SELECT id_uf, month_start, 'DUE', NULL, due FROM unit_months
    UNION ALL
    SELECT id_uf, fecha, 'PAYMENT', id, -coalesce(importe, 0)
    FROM pago WHERE fecha IS NOT NULL AND id_uf IN (SELECT id FROM unidad_funcional)
)
SELECT id_uf, row_number() OVER w AS entry_no, entry_date, kind, id_pago, amount,
       (sum(amount) OVER w)::DECIMAL(28, 2) AS balance
FROM entries WINDOW w AS (PARTITION BY id_uf ORDER BY entry_date, kind, id_pago)
