-- Each unit's open debt by age on 30 September 2025.
-- uses: unit_months
WITH dues AS (
    SELECT id_uf, month_start, due, date_diff('month', month_start, DATE '2025-09-01') AS age,
           sum(greatest(due, 0)) OVER (PARTITION BY id_uf ORDER BY month_start) AS owed,
           sum(greatest(-due, 0)) OVER (PARTITION BY id_uf)
           + (SELECT coalesce(sum(importe), 0) FROM pago p
              WHERE p.id_uf = m.id_uf AND fecha <= DATE '2025-09-30') AS credit
    FROM unit_months m WHERE month_start <= DATE '2025-09-01'
), unpaid AS (
    SELECT *, least(due, owed - greatest(credit, 0)) AS rest FROM dues WHERE due > 0
)
SELECT id_uf,
       sum(if(age = 0, rest, 0))::DECIMAL(28, 2) AS age_0,
       sum(if(age BETWEEN 1 AND 2, rest, 0))::DECIMAL(28, 2) AS age_1_2,
       sum(if(age BETWEEN 3 AND 5, rest, 0))::DECIMAL(28, 2) AS age_3_5,
       sum(if(age BETWEEN 6 AND 11, rest, 0))::DECIMAL(28, 2) AS age_6_11,
       sum(if(age >= 12, rest, 0))::DECIMAL(28, 2) AS age_12_plus,
       sum(rest)::DECIMAL(28, 2) AS total_open, min(month_start) AS oldest_open
FROM unpaid WHERE rest > 0 GROUP BY id_uf
