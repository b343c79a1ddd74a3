-- Every ordered pair of people that a contact value links, with the channel.
WITH contacts AS (
    SELECT dni, unnest(['email', 'phone', 'account']) AS channel,
           unnest([lower(trim(email, ' ')), regexp_replace(nro_telefono, '[^0-9]', '', 'g'),
                   trim(cvu_o_cbu, ' ')]) AS contact
    FROM persona
), linking AS (
    FROM contacts WHERE contact <> '' QUALIFY count(*) OVER (PARTITION BY channel, contact) <= 20
)
SELECT a.dni AS dni_a, b.dni AS dni_b, channel
FROM linking a JOIN linking b USING (channel, contact) WHERE a.dni <> b.dni
