-- Every charge of a known statement, with that statement's building, month and due dates.
SELECT g.*, e.* EXCLUDE (id) FROM gasto g JOIN expensa e ON e.id = g.id_expensa
