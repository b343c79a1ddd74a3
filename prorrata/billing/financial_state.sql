-- Every unit's account for June 2025.
-- uses: arrears_by_unit_month
WITH movements (id_uf, day, due, paid, late_fee) AS (
    SELECT id_uf, make_date(anio, mes, 1), due, 0, late_fee FROM arrears_by_unit_month
    UNION ALL
    SELECT id_uf, date_trunc('month', fecha)::DATE, 0, coalesce(importe, 0), 0 FROM pago
), accounts AS (
    SELECT u.id AS id_uf,
           sum(if(day < DATE '2025-06-01', due - paid, 0))::DECIMAL(28, 2) AS opening_balance,
           sum(if(day = DATE '2025-06-01', due, 0))::DECIMAL(28, 2) AS due,
           sum(if(day = DATE '2025-06-01', paid, 0))::DECIMAL(28, 2) AS paid,
           sum(if(day = DATE '2025-06-01', late_fee, 0))::DECIMAL(28, 2) AS late_fee
    FROM unidad_funcional u LEFT JOIN movements m ON m.id_uf = u.id GROUP BY u.id
)
SELECT *, (opening_balance + due - paid + late_fee)::DECIMAL(28, 2) AS closing_balance
FROM accounts
