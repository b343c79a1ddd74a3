-- Amounts above two and a half times the median of the six months before.
-- uses: category_amounts
SELECT id_consorcio, category, now.anio, now.mes, now.amount,
       quantile_disc(past.amount, 0.5) AS baseline, count(*)::INT AS history_months,
       now.amount::DOUBLE / baseline AS ratio
FROM category_amounts now JOIN category_amounts past USING (id_consorcio, category)
WHERE past.amount > 0 AND now.month_no - past.month_no BETWEEN 1 AND 6
GROUP BY id_consorcio, category, now.anio, now.mes, now.amount
HAVING history_months >= 3 AND now.amount > 2.5 * baseline
