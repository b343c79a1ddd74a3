-- Every building's funds from January 2024 to September 2025.
-- uses: placed_payments, placed_charges
WITH movements (id_consorcio, month_no, money_in, money_out) AS (
    SELECT id_consorcio, anio * 12 + mes - 1, coalesce(sum(importe), 0), 0
    FROM placed_payments GROUP BY 1, 2
    UNION ALL
    SELECT id_consorcio, anio * 12 + mes - 1, 0, coalesce(sum(importe), 0)
    FROM placed_charges GROUP BY 1, 2
), grid AS (
    SELECT id AS id_consorcio, 2024 * 12 + unnest(range(21))::INT AS shown FROM consorcio
)
SELECT id_consorcio, shown // 12 AS anio, shown % 12 + 1 AS mes,
       sum(if(month_no < shown, money_in - money_out, 0))::DECIMAL(28, 2) AS opening_balance,
       sum(if(month_no = shown, money_out, 0))::DECIMAL(28, 2) AS charged,
       sum(if(month_no = shown, money_in, 0))::DECIMAL(28, 2) AS collected,
       sum(if(month_no <= shown, money_in - money_out, 0))::DECIMAL(28, 2) AS closing_balance,
       (sum(money_in) FILTER (shown - month_no BETWEEN 0 AND 11))::DOUBLE
       / nullif(greatest(sum(money_out) FILTER (shown - month_no BETWEEN 0 AND 11), 0), 0)
           AS collection_rate_12m
FROM grid LEFT JOIN movements USING (id_consorcio) GROUP BY id_consorcio, shown
