-- The new payments of accounts with several units, split by the units' latest dues.
-- uses: bank_lines, unit_months
WITH held AS (
    SELECT trim(cvu_o_cbu, ' ') AS bank_key, id AS id_uf
    FROM persona JOIN unidad_funcional ON dni_persona = dni
    QUALIFY count(*) OVER (PARTITION BY bank_key) > 1
), accounts AS (
    SELECT bank_key, year(fecha)::INT AS anio, month(fecha)::INT AS mes, count(*) AS payments,
           sum(importe)::DECIMAL(28, 2) AS account_total
    FROM bank_lines ANTI JOIN pago USING (id) WHERE wins GROUP BY ALL
), weighted AS (
    SELECT *, (SELECT greatest(arg_max(due, m.anio * 12 + m.mes), 0) FROM unit_months m
               WHERE m.id_uf = held.id_uf AND m.anio * 12 + m.mes <= a.anio * 12 + a.mes) AS weight
    FROM accounts a JOIN held USING (bank_key)
), pointed AS (
    SELECT *, if(sum(weight) OVER w = 0, 1, weight * 100)::HUGEINT AS points
    FROM weighted WINDOW w AS (PARTITION BY bank_key, anio, mes)
), parts AS (
    SELECT *, abs(account_total * 100)::HUGEINT AS whole,
           whole * points // sum(points) OVER w AS part, whole * points % sum(points) OVER w AS lost
    FROM pointed WINDOW w AS (PARTITION BY bank_key, anio, mes)
)
SELECT id_uf, anio, mes, payments, account_total, weight::DECIMAL(28, 2) AS weight,
       ((part + (row_number() OVER (w ORDER BY lost DESC, id_uf) <= whole - sum(part) OVER w)::INT)
            ::DECIMAL(30, 0) * 0.01 * sign(account_total))::DECIMAL(28, 2) AS amount
FROM parts WINDOW w AS (PARTITION BY bank_key, anio, mes)
