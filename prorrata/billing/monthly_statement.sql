-- Each unit's share of May 2025.
-- uses: building_months
SELECT u.id AS id_uf, id_consorcio, nro_uf, dni_persona, coeficiente,
       ordinary::DECIMAL(28, 2) AS ordinary_total,
       extraordinary::DECIMAL(28, 2) AS extraordinary_total,
       (ordinary * coeficiente * 0.01)::DECIMAL(28, 6) AS ordinary_share,
       (extraordinary * coeficiente * 0.01)::DECIMAL(28, 6) AS extraordinary_share,
       (charged * coeficiente * 0.01)::DECIMAL(28, 6) AS monto_uf
FROM unidad_funcional u JOIN building_months USING (id_consorcio) WHERE anio = 2025 AND mes = 5
