-- Each held unit's debt on each charged statement, set against the payments of all months
-- (scope 'all') and against those of the statement's own month (scope 'month').
-- uses: placed_payments, placed_charges
WITH shares AS (
    SELECT u.id AS id_uf, dni_persona AS dni, id_consorcio, id_expensa, anio, mes,
           primer_fecha_vto AS first_due, segunda_fecha_vto AS second_due,
           sum(importe::DECIMAL(28, 2) * coeficiente * 0.01) AS share
    FROM unidad_funcional u JOIN placed_charges USING (id_consorcio)
    WHERE dni_persona IN (SELECT dni FROM persona) GROUP BY ALL
), monthly AS (
    SELECT id_uf, anio, mes, sum(importe) AS amount, min(fecha) AS earliest, max(fecha) AS latest
    FROM placed_payments GROUP BY ALL
), scoped AS (
    SELECT *, coalesce(sum(amount) OVER w, 0) AS paid,
           min(earliest) OVER w BETWEEN first_due + 1 AND second_due AS in_grace,
           max(latest) OVER w > second_due AS late
    FROM (SELECT *, unnest(['all', 'month']) AS scope
          FROM shares LEFT JOIN monthly USING (id_uf, anio, mes))
    WINDOW w AS (PARTITION BY id_uf, if(scope = 'all', 0, anio * 12 + mes))
), rated AS (
    SELECT *, if(in_grace, 0.02, 0.00) + if(late, 0.05, 0.00) AS rate FROM scoped
)
SELECT scope, id_consorcio, id_uf, id_expensa, dni, anio, mes,
       (share - paid)::DECIMAL(28, 8) AS pendiente_expensa,
       if(paid = 0, 0.05 * share, if(rate = 0, 0, rate * (share - paid)))::DECIMAL(28, 8)
           AS morosidad_calculada,
       (pendiente_expensa + morosidad_calculada)::DECIMAL(28, 8) AS total_pendiente
FROM rated
