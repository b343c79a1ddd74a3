-- The three holders whose worst single month has the largest late fee.
-- uses: arrears_by_unit_month
WITH worst AS (
    SELECT a.*, p.* FROM arrears_by_unit_month a
    JOIN unidad_funcional u ON u.id = a.id_uf JOIN persona p ON p.dni = u.dni_persona
    QUALIFY row_number() OVER (PARTITION BY dni ORDER BY late_fee DESC, id_uf, anio, mes) = 1
)
SELECT row_number() OVER (ORDER BY late_fee DESC, id_uf, anio, mes)::INT AS puesto,
       id_uf, dni, nombre, apellido, email, nro_telefono, anio, mes,
       (due - paid)::DECIMAL(28, 2) AS pendiente_expensa, late_fee AS morosidad_calculada,
       total_pending AS total_pendiente
FROM worst QUALIFY puesto <= 3
