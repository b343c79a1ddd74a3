-- The exported people under the trial salt.
SELECT sha256('sal-de-prueba' || dni) AS dni_hash, sha256('sal-de-prueba' || email) AS email_hash,
       sha256('sal-de-prueba' || nro_telefono) AS phone_hash,
       sha256('sal-de-prueba' || cvu_o_cbu) AS account_hash, id_tipo_persona,
       (SELECT count(*) FROM unidad_funcional WHERE dni_persona = dni) AS units_held
FROM persona
