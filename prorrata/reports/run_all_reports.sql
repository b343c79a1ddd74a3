-- The row count and control total of every report.
-- uses: weekly_cash_flow, monthly_by_department, collection_by_expense_type
-- uses: top_months, top_debtors, payment_intervals
WITH totals (reports, row_count, amount) AS (
    SELECT ['weekly_cash_flow'], count(*), sum(recaudacion_total) FROM weekly_cash_flow
    UNION ALL
    SELECT ['monthly_by_department'], count(*),
           sum(list_sum(list_value(*COLUMNS(* EXCLUDE departamento))))
    FROM monthly_by_department
    UNION ALL
    SELECT ['collection_by_expense_type'], count(*),
           sum(list_sum(list_value(*COLUMNS(* EXCLUDE (tipo_gasto, orden)))))
    FROM collection_by_expense_type
    UNION ALL
    SELECT ['top_months'], count(*), sum(total) FROM top_months
    UNION ALL
    SELECT ['top_debtors', 'top_debtors_xml'], count(*), round(sum(total_pendiente), 2)
    FROM top_debtors
    UNION ALL
    SELECT ['payment_intervals', 'payment_history_xml'], count(*), sum(dias_entre_pagos)::BIGINT
    FROM payment_intervals
)
SELECT unnest(reports) AS report, row_count, coalesce(amount, 0)::DECIMAL(28, 2) AS control_total
FROM totals
