-- The interval report within 2025, with each unit's first row.
-- uses: interval_rows
SELECT * EXCLUDE (scope) FROM interval_rows WHERE scope = 'year' AND anio = 2025
