-- The payments that the bank's files add.
-- uses: bank_lines
SELECT id,
       (SELECT if(count(*) = 1, min(u.id), NULL)
        FROM persona p JOIN unidad_funcional u ON u.dni_persona = p.dni
        WHERE trim(p.cvu_o_cbu, ' ') = bank_key) AS id_uf,
       fecha, importe
FROM bank_lines ANTI JOIN pago USING (id) WHERE wins
