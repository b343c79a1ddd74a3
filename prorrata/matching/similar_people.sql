-- Linked people whose names are at most two edits apart. The distance function counts bytes, so
-- each pair's characters are first mapped to single bytes.
-- uses: contact_links
WITH names AS (
    SELECT dni, regexp_replace(trim(lower(nombre || ' ' || apellido), ' '), ' +', ' ', 'g') AS name
    FROM persona
), pairs AS (
    SELECT dni_a, dni_b, list(channel) AS channels, a.name AS one, b.name AS other,
           array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS alphabet,
           array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS bytes
    FROM contact_links JOIN names a ON a.dni = dni_a JOIN names b ON b.dni = dni_b
    WHERE dni_a < dni_b GROUP BY dni_a, dni_b, a.name, b.name
)
SELECT dni_a, dni_b,
       levenshtein(translate(one, alphabet, bytes), translate(other, alphabet, bytes))::INT
           AS distance,
       'email' IN channels AS same_email, 'phone' IN channels AS same_phone,
       'account' IN channels AS same_account
FROM pairs WHERE distance <= 2
