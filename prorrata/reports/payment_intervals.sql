-- The interval report over all years, without each unit's first row.
-- uses: interval_rows
SELECT * EXCLUDE (scope) FROM interval_rows WHERE scope = 'all' AND orden_pago > 1
