"""Tests for the tables written by the imports. People, keys and invalid lines are synthetic."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from prorrata import Books, Store
from prorrata.imports import full_load as loading
from prorrata.imports.payment_archive import PaymentArchive
from prorrata.plans import imports
from prorrata.sources.runs import StepFailed
from prorrata.sqlspec import build_sql
from tests.compare import connect_duckdb, collect_sorted_tuples
from tests.tables import make_staged_lines

BANK_KEY = "9" * 22


def test_import_people_validates_normalizes_and_upserts(spark, tables, output):
    lines = [
        f"ana  maría;PAZ; 10 ; Ana P@X.test; 55 ;{BANK_KEY} caja;1",
        "Twice;A;20;a@x.test;;;0",
        "Twice;B;20;broken;;;0",
        "Zero;A;030;a@x.test;;;0",
        "Zero;B;30;a@x.test;;;0",
        "Blank;A; ;a@x.test;;;0",
        "Word;A;1.5;a@x.test;;;0",
        "Silent;A;40;;;;0",
        "Short;A;50",
        ";;60;new@x.test;;;yes",
    ]
    existing_people = [
        (dni, "Old", "Name", "old@x.test", "1", "2", 0) for dni in (20, 60)
    ]
    data_dir = tables(
        persona=existing_people, archivo_personas=make_staged_lines(lines, 1)
    )
    log_df = imports.import_people(spark, data_dir, output)
    store = Store(spark, output)
    assert collect_sorted_tuples(log_df, "dni", "accion") == [
        (10, "INSERT"),
        (60, "UPDATE"),
    ]
    assert collect_sorted_tuples(store.read("persona")) == [
        (10, "Ana María", "Paz", "anap@x.test", "55", BANK_KEY, 0),
        existing_people[0],
        (60, None, None, "new@x.test", None, None, 1),
    ]
    assert collect_sorted_tuples(
        store.read("people_errors"), "id_linea", "tipo_error"
    ) == [
        (3, "DNI duplicado"),
        (4, "DNI duplicado"),
        (4, "Email inválido"),
        (7, "DNI nulo/vacío"),
        (8, "DNI no numérico"),
    ]
    assert collect_sorted_tuples(
        store.read("people_quarantine"), "linea", "reason"
    ) == [(lines[8], "MALFORMED")]
    assert collect_sorted_tuples(imports.people_import_balance(spark, data_dir)) == [
        (1, 10, 1, 4, 2, 1, 1, 1)
    ]


def test_full_load_from_files_handles_dangling_foreign_keys(
    spark, tables, tmp_path, output
):
    base_record = {"Nombre del consorcio": "SOL ", "Mes": "mayo "}
    work_fields = {
        "Cuota actual": "1",
        "Total cuotas": "3",
        "Importe": "900.00",
        "Detalle": "Techo",
    }
    file_contents = {
        "people": f"header\nAna;Paz;10;a@x.test;1;{BANK_KEY};0\n",
        "consortia": "header\nSol;Calle 1;99\n;Calle 2;98\nLuna;A;1\nluna;B;1\n",
        "units": "header\nsol\t1\tPB\tA\t100,0\nMar\t1\tPB\tA\t1\nSol\t2\tPB\tB\t101\n",
        "holders": f"header\n{BANK_KEY}|Sol|1|PB|A\n{BANK_KEY}|Sol|2|PB|B\n",
        "monthly_charges": json.dumps(
            [{**base_record, "LIMPIEZA": "1,200,50", "SEGUROS": "?"}, {}]
        ),
        "extraordinary_charges": json.dumps(
            [base_record | work_fields, base_record | work_fields | {"Mes": "junio"}]
        ),
        "payments": f"header\n7,12/05/2025,{BANK_KEY},$ 500\n8,31/04/2025,{BANK_KEY},1\n",
    }
    for source, text in file_contents.items():
        (tmp_path / source).write_text(text, encoding="utf-8")
    data_dir = tables(
        unidad_funcional=[(1, 70)],
        gasto=[(1, 80, 0, "5.00")],
        pago=[(1, 90, "2025-01-01", "1.00", "2025-01-01")],
    )
    paths = loading.InputPaths(
        **{source: str(tmp_path / source) for source in file_contents}
    )
    imports.full_load(spark, data_dir, output, paths, year=2024)

    books = Books.open(spark, output)
    store = Store(spark, output)
    (building,), (statement,) = books.consortia.collect(), books.statements.collect()
    (unit,) = books.units.where("id_uf != 1").collect()
    assert building.id_consorcio > 70 and statement.id_expensa > 80 and unit.id_uf > 90
    assert unit[1:] == (building.id_consorcio, 1, "PB", "A", 100, 10)
    assert (statement.first_due, statement.second_due) == (
        date(2024, 5, 10),
        date(2024, 5, 20),
    )
    assert collect_sorted_tuples(books.charges.where("id != 1").drop("id")) == [
        (statement.id_expensa, 0, Decimal("1200.50"), "LIMPIEZA", None, None),
        (statement.id_expensa, 1, Decimal("900.00"), "Techo", 1, 3),
    ]
    assert collect_sorted_tuples(books.payments, "id", "id_uf", "importe") == [
        (1, 90, 1),
        (7, unit.id_uf, 500),
    ]
    for source, expected_reasons in {
        "consortia": ["CONFLICT", "CONFLICT", "NO_NAME"],
        "units": ["BAD_COEFFICIENT", "NO_CONSORTIUM"],
        "holders": ["NO_UNIT"],
        "monthly_charges": ["BAD_AMOUNT", "NO_CONSORTIUM"],
        "extraordinary_charges": ["NO_STATEMENT"],
        "payments": ["BAD_DATE"],
    }.items():
        assert (
            sorted(row.reason for row in store.read(f"{source}_quarantine").collect())
            == expected_reasons
        )


# SQL that applies each import's change log to the tables, executed in order.
APPLY_LOG_SQL = {
    "import_people": """
        DELETE FROM persona WHERE dni IN (SELECT dni FROM log);
        INSERT INTO persona SELECT * EXCLUDE (entrega, accion) FROM log
        QUALIFY entrega = max(entrega) OVER (PARTITION BY dni)""",
    "import_consortia": """
        UPDATE consorcio SET domicilio = log.domicilio, cuit = log.cuit
        FROM log WHERE id = matched_id;
        INSERT INTO consorcio SELECT nextval('ids'), name_key, domicilio, cuit
        FROM log WHERE matched_id IS NULL""",
    "import_units": """
        UPDATE unidad_funcional SET piso = log.piso, depto = log.depto,
            coeficiente = log.coeficiente FROM log WHERE id = matched_id;
        INSERT INTO unidad_funcional BY NAME
        SELECT nextval('ids') AS id, * EXCLUDE (accion, matched_id)
        FROM log WHERE matched_id IS NULL""",
    "import_unit_holders": """
        UPDATE unidad_funcional SET dni_persona = dni
        FROM (SELECT DISTINCT id_uf, dni FROM log WHERE status = 'LINKED') WHERE id = id_uf""",
    "winning_records": """
        INSERT INTO expensa BY NAME SELECT nextval('ids') AS id, id_consorcio, anio, mes
        FROM log ANTI JOIN expensa USING (id_consorcio, anio, mes);
        DELETE FROM gasto WHERE id_tipo_gasto = 0
        AND id_expensa IN (SELECT id FROM expensa JOIN log USING (id_consorcio, anio, mes))""",
    "import_monthly_charges": """
        INSERT INTO gasto SELECT nextval('ids'), id, 0, importe, concepto, NULL, NULL FROM log
        NATURAL JOIN (SELECT id_consorcio, anio, mes, min(id) AS id FROM expensa GROUP BY ALL)""",
    "import_extraordinary_charges": """
        INSERT INTO gasto
        SELECT nextval('ids'), id_expensa, 1, importe, NULL, cuota_actual, total_cuotas
        FROM log WHERE status = 'LOADED'""",
    "import_bank_payments": "INSERT INTO pago BY NAME FROM log",
}

# Contents of each written table, excluding surrogate IDs that the load may assign arbitrarily.
TABLE_CONTENT_QUERIES = (
    "FROM persona",
    "SELECT lower(nombre), domicilio, cuit FROM consorcio",
    """SELECT lower(nombre), u.* EXCLUDE (id, id_consorcio)
       FROM unidad_funcional u LEFT JOIN consorcio c ON c.id = id_consorcio""",
    """SELECT lower(nombre), anio, mes, importe, cuota_actual, if(id_tipo_gasto = 0, concepto, '')
       FROM expensa e FULL JOIN gasto ON e.id = id_expensa
       LEFT JOIN consorcio c ON c.id = id_consorcio""",
    """SELECT p.id, fecha, importe, nro_uf, dni_persona
       FROM pago p LEFT JOIN unidad_funcional u ON u.id = id_uf""",
)


def test_full_load_resumes_matches_reference_sql_and_is_idempotent(
    spark, awkward_dir, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        StepFailed, match="import_unit_holders"
    ):
        patch.setattr(loading, "import_unit_holders", lambda *_: 1 / 0)
        imports.full_load(spark, awkward_dir, output)
    summary = imports.full_load(spark, awkward_dir, output).collect()
    store = Store(spark, output)
    assert store.labels.count("import_people") == 1

    initial_db, expected_db, actual_db = (connect_duckdb(awkward_dir) for _ in range(3))
    expected_db.execute("CREATE SEQUENCE ids START 1000000000000")
    for name, apply_sql in APPLY_LOG_SQL.items():
        expected_db.execute(
            f"CREATE OR REPLACE TABLE log AS {build_sql(name)}; {apply_sql}"
        )
    for name in loading.WRITTEN_TABLES:
        written = store.read(name).toArrow()
        assert len(written[0].drop_null().unique()) == len(written), f"ids of {name}"
        actual_db.register("written", written)
        actual_db.execute(f"CREATE OR REPLACE TABLE {name} AS FROM written")
    for query in TABLE_CONTENT_QUERIES:
        ordered_query = f"{query} ORDER BY ALL"
        assert (
            actual_db.sql(ordered_query).fetchall()
            == expected_db.sql(ordered_query).fetchall()
        ), query

    assert {row.table_name for row in summary} == {*loading.WRITTEN_TABLES}
    for name, rows_before, *totals_after in summary:
        amount_col, foreign_key = loading.WRITTEN_TABLES[name]
        unlinked_expr = f"count(*) - count({foreign_key})" if foreign_key else "NULL"
        totals_query = (
            f"SELECT count(*), sum({amount_col or 'NULL'}), {unlinked_expr} FROM {name}"
        )
        assert [tuple(totals_after)] == expected_db.sql(totals_query).fetchall()
        assert rows_before == initial_db.sql(totals_query).fetchall()[0][0]

    imports.full_load(spark, awkward_dir, output)
    rerun_store = Store(spark, output)
    assert rerun_store.labels.count("import_people") == 2
    for name in loading.WRITTEN_TABLES:
        assert collect_sorted_tuples(rerun_store.read(name)) == collect_sorted_tuples(
            store.read(name)
        ), name


def test_delivery_partitions_are_upserted_in_order_into_input_dir(
    spark, tables, tmp_path
):
    for delivery, email in ((10, "new@x.test"), (9, "old@x.test")):
        file = tmp_path / "inbox" / f"entrega={delivery}" / "people.csv"
        file.parent.mkdir(parents=True)
        file.write_text(f"header\nAna;Paz;7;{email};;;0\n")
    data_dir = tables()
    log_df = imports.import_people(
        spark, data_dir, output_dir=data_dir, path=str(tmp_path / "inbox")
    )
    assert collect_sorted_tuples(log_df, "entrega", "accion") == [
        (9, "INSERT"),
        (10, "UPDATE"),
    ]
    assert collect_sorted_tuples(
        Books.open(spark, data_dir).people, "dni", "email"
    ) == [(7, "new@x.test")]


def test_separator_and_first_row_are_configurable(spark, tables):
    data_dir = tables(archivo_pagos=[(1, "f", 1, "2025-09-02", "5|01/09/2025||10.00")])
    inserted_df = imports.import_bank_payments(
        spark, data_dir, separator="|", first_row=1
    )
    assert collect_sorted_tuples(inserted_df) == [(5, None, date(2025, 9, 1), 10)]


def test_archive_load_writes_only_affected_partitions_and_recovers_from_failure(
    spark, tables, output, monkeypatch
):
    payment_dates = ["2025-01-05", "2025-02-05", None, "2025-02-28", "2025-03-01"]
    data_dir = tables(
        pago=[(n, 1, day, "10", "2025-04-01") for n, day in enumerate(payment_dates)]
    )
    payments_df = Books.open(spark, data_dir).payments
    archive = PaymentArchive(spark, output)
    archive.load(payments_df.where("id < 3"))
    january_files = sorted(Path(archive.path, "period=2025-01").iterdir())

    late_batch_df = payments_df.where(col("id") >= 2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "save", lambda *_: 1 / 0)
        archive.load(late_batch_df)
    archive = PaymentArchive(spark, output)
    archive.load(late_batch_df)
    archive.load(late_batch_df)

    assert sorted(Path(archive.path, "period=2025-01").iterdir()) == january_files
    assert collect_sorted_tuples(
        archive.payments().drop("period")
    ) == collect_sorted_tuples(payments_df)
    assert collect_sorted_tuples(archive.totals()) == [
        ("2025-01", 1, 10, 0),
        ("2025-02", 2, 20, 1),
        ("2025-03", 1, 10, 1),
        ("undated", 1, 10, 0),
    ]
