-- Every charged statement with one column per category.
-- uses: placed_charges
WITH sums AS (
    SELECT id_expensa, id_consorcio, anio, mes,
           sum(if(heading = 'bancarios', amount, 0))::DECIMAL(28, 2) AS bancarios,
           sum(if(heading = 'limpieza', amount, 0))::DECIMAL(28, 2) AS limpieza,
           sum(if(heading = 'administracion', amount, 0))::DECIMAL(28, 2) AS administracion,
           sum(if(heading = 'seguros', amount, 0))::DECIMAL(28, 2) AS seguros,
           sum(if(heading = 'gastos generales', amount, 0))::DECIMAL(28, 2) AS gastos_generales,
           sum(if(heading = 'servicios publicos-agua', amount, 0))::DECIMAL(28, 2) AS agua,
           sum(if(heading = 'servicios publicos-luz', amount, 0))::DECIMAL(28, 2) AS luz,
           sum(amount * id_tipo_gasto)::DECIMAL(28, 2) AS extraordinary,
           count(*) AS charges, sum(amount)::DECIMAL(28, 2) AS total
    FROM (SELECT *, coalesce(importe, 0)::DECIMAL(28, 2) AS amount,
                 if(id_tipo_gasto = 0, lower(trim(concepto, ' ')), NULL) AS heading
          FROM placed_charges)
    GROUP BY ALL
)
SELECT * EXCLUDE (extraordinary, charges, total),
       (total - extraordinary - bancarios - limpieza - administracion - seguros
        - gastos_generales - agua - luz)::DECIMAL(28, 2) AS other_ordinary,
       extraordinary, charges, total
FROM sums
