-- What the nested XML holds for each unit.
-- uses: payment_intervals
SELECT id_uf, dni, propietario AS nombre, total_pagos_uf AS total_pagos,
       coalesce(promedio_dias_entre_pagos_uf, 0) AS promedio_dias_entre_pagos,
       coalesce(promedio_dias_demora_uf, 0) AS promedio_dias_demora,
       count(*) AS pago_elements, min(pago_actual) AS first_date, max(pago_actual) AS last_date,
       coalesce(sum(dias_demora), 0)::BIGINT AS delay_sum
FROM payment_intervals GROUP BY ALL
