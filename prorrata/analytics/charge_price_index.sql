-- The chained price index of each category.
-- uses: category_amounts
WITH amounts AS (
    FROM category_amounts WHERE amount > 0
), links AS (
    SELECT b.category, b.anio, b.mes, count(a.amount) AS matched,
           (sum(b.amount) FILTER (a.amount > 0))::DOUBLE / sum(a.amount) AS monthly_ratio
    FROM amounts b LEFT JOIN amounts a
      ON a.id_consorcio = b.id_consorcio AND a.category = b.category AND a.month_no = b.month_no - 1
    GROUP BY ALL
)
SELECT *, 100 * product(coalesce(monthly_ratio, 1))
                OVER (PARTITION BY category ORDER BY anio, mes) AS price_index
FROM links
