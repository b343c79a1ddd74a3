-- Every unit with masked holder and building data.
WITH masked AS (
    SELECT u.id AS id_uf, id_consorcio, nro_uf,
           [lpad(if(length(x) > 3, right(x, 3), ''), length(x)::INT, 'X')
            FOR x IN [dni::TEXT, nro_telefono, cvu_o_cbu, cuit]] AS endings,
           [rpad(if(length(x) > 3, left(x, 1), ''), length(x)::INT, 'X')
            FOR x IN [email, domicilio]] AS initials
    FROM unidad_funcional u
    LEFT JOIN persona ON dni = dni_persona
    LEFT JOIN consorcio c ON c.id = id_consorcio
)
SELECT id_uf, id_consorcio, nro_uf, endings[1] AS dni, initials[1] AS email,
       endings[2] AS nro_telefono, endings[3] AS cvu_o_cbu, endings[4] AS cuit,
       initials[2] AS domicilio
FROM masked
