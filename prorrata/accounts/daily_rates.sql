-- The highest positive quote of each day.
SELECT fecha AS rate_date, max(valor) AS rate FROM cotizacion WHERE valor > 0 GROUP BY fecha
