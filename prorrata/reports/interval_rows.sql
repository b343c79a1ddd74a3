-- Each payment with each ordinary charge of its month, numbered over the unit's whole history
-- (scope 'all') and within each year (scope 'year').
-- uses: placed_payments, placed_charges
WITH pairs AS (
    SELECT id_uf, p.id AS payment, c.id AS charge, anio, mes, fecha, primer_fecha_vto AS due,
           unnest(['all', 'year']) AS scope
    FROM placed_payments p JOIN placed_charges c USING (id_consorcio, anio, mes)
    WHERE id_tipo_gasto = 0
), numbered AS (
    SELECT *, row_number() OVER w AS n, lag(fecha) OVER w AS previous
    FROM pairs
    WINDOW w AS (PARTITION BY id_uf, if(scope = 'all', 0, anio) ORDER BY fecha, payment, charge)
)
SELECT scope, id_uf, n AS orden_pago, h.dni, h.nombre || ' ' || h.apellido AS propietario,
       b.nombre AS consorcio, piso || ' ' || depto AS departamento, nro_uf, anio, mes,
       due AS vencimiento, previous AS pago_anterior, fecha AS pago_actual,
       (fecha - previous)::INT AS dias_entre_pagos, (fecha - due)::INT AS dias_demora,
       max(n) OVER w AS total_pagos_uf,
       trunc(avg(fecha - previous) OVER w)::INT AS promedio_dias_entre_pagos_uf,
       trunc(avg(fecha - due) FILTER (n > 1) OVER w)::INT AS promedio_dias_demora_uf
FROM numbered
JOIN unidad_funcional u ON u.id = id_uf
JOIN consorcio b ON b.id = u.id_consorcio
JOIN persona h ON h.dni = u.dni_persona
WINDOW w AS (PARTITION BY scope, id_uf, if(scope = 'all', 0, anio))
