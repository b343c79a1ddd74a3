"""Tests for multi-step loads: resume, month-end close and retry. All test data is synthetic."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from prorrata import Books, Store, Warehouse
from prorrata.imports import full_load as loading
from prorrata.imports import retry
from prorrata.imports.monthly_charges import import_monthly_charges
from prorrata.plans import billing, imports
from prorrata.sources.runs import StepFailed
from prorrata.sources.scratch import new_scratch_path
from tests.compare import collect_sorted_tuples
from tests.tables import make_staged_lines

OLD_KEY, NEW_KEY = "1" * 22, "2" * 22


def make_record(building, month, **values):
    return {"Nombre del consorcio": building, "Mes": month, **values}


def make_work_record(building, month, amount):
    installment_fields = {"Cuota actual": "1", "Total cuotas": "2"}
    return make_record(
        building, month, Importe=amount, Detalle="Techo", **installment_fields
    )


def run_with_failing_step(monkeypatch, module, step, job):
    with monkeypatch.context() as patch, pytest.raises(StepFailed, match=step):
        patch.setattr(module, step, lambda *_, **__: 1 / 0)
        job()


@pytest.fixture
def waiting(tables):
    """Seed building Sol with one unit, and stage files adding Mar with its unit, holder and charges."""
    master_lines = [
        *make_staged_lines(["Mar;Calle 2;98"], "consorcios"),
        *make_staged_lines(["Mar\t1\tPB\tA\t50"], "unidades", start=10),
    ]
    links = [
        (NEW_KEY, "Mar", 1),
        (OLD_KEY, "Sol", 1),
        (NEW_KEY, "Sol", 1),
        ("3", "Mar", 1),
    ]
    work_records = [
        *[make_work_record("Mar", "octubre", "200")] * 2,
        make_work_record("Sol", "octubre", "40"),
        make_work_record("Mar", "junio", "1"),
        make_work_record("Sol", "octubre", "mucho"),
    ]
    monthly_records = [
        make_record("Mar", "octubre", LIMPIEZA="800"),
        make_record("Sol", "octubre", SEGUROS="60"),
    ]
    payment_lines = [f"7,12/10/2025,{NEW_KEY},100", "8,12/10/2025,,9"]
    return tables(
        consorcio=[(1, " Sol"), (2, None)],
        persona=[(10, "Ana", "Paz", None, None, OLD_KEY, 1)],
        unidad_funcional=[(1, 1, 1, "PB", "A", 100)],
        expensa=[(1, 1, 2025, 9)],
        gasto=[(1, 1, 0, 30)],
        archivo_personas=make_staged_lines([f"Eva;Gil;20;e@x.test;;{NEW_KEY};0"], 1),
        archivo_maestros=master_lines,
        archivo_vinculos=make_staged_lines(
            [*("{}|{}|{}||".format(*link) for link in links), "short"]
        ),
        archivo_gastos=[
            (1, "servicios", json.dumps(monthly_records)),
            (2, "extraordinarios", json.dumps(work_records)),
            (3, "extraordinarios", "[{"),
        ],
        archivo_pagos=make_staged_lines(payment_lines, "2025-10-13"),
    )


def test_resumed_load_does_not_treat_unrelated_import_as_completed_step(
    spark, tables, tmp_path, output, monkeypatch
):
    (tmp_path / "own").write_text("1|01/09/2025||10\n")
    (tmp_path / "other").write_text("header\n2,01/09/2025,,20\n")
    input_dir = tables()
    paths = loading.InputPaths(payments=str(tmp_path / "own"))
    options = loading.LoadOptions(payments_separator="|", payments_first_row=1)

    def load():
        imports.full_load(spark, input_dir, output, paths, options=options)

    run_with_failing_step(monkeypatch, loading, "import_consortia", load)
    (tmp_path / "own").write_text("1|01/09/2025||10\n3|01/09/2025||30\n")
    run_with_failing_step(monkeypatch, loading, "import_consortia", load)
    assert (
        Store(spark, output).labels.count("import_people") == 2
    ), "new input starts a new run"

    imports.import_bank_payments(spark, input_dir, output, str(tmp_path / "other"))
    load()
    assert Store(spark, output).labels.count("import_people") == 2
    payments_df = Books.open(spark, output).payments
    assert collect_sorted_tuples(payments_df, "id", "importe") == [
        (1, 10),
        (2, 20),
        (3, 30),
    ]


def test_monthly_load_rewrites_only_affected_partitions(
    spark, tables, tmp_path, output
):
    input_dir = tables(
        consorcio=[(1, "Sol"), (2, "Mar")],
        expensa=[(1, 1, 2025, 4), (2, 1, 2025, 5), (3, 2, 2025, 5)],
        gasto=[
            (1, 1, 0, 1, "SEGUROS"),
            (2, 2, 0, 2),
            (3, 2, 1, 3),
            (4, 3, 0, 4),
            (5, 99, 0, 5),
        ],
    )

    def load(month, amount):
        (tmp_path / month).write_text(
            json.dumps([make_record("Sol", month, SEGUROS=amount)])
        )
        imports.import_monthly_charges(spark, input_dir, output, str(tmp_path / month))
        files = Store(spark, output).read("gasto").inputFiles()
        return {Path(file).parent.name: file for file in files}

    before = load("abril", "10")
    after = load("mayo", "20")
    assert [
        partition for partition in before if before[partition] != after[partition]
    ] == ["period=2025-05"]
    assert collect_sorted_tuples(
        Books.open(spark, output).charges, "id_expensa", "importe"
    ) == [
        (1, 10),
        (2, 3),
        (2, 20),
        (3, 4),
        (99, 5),
    ]


def test_json_numbers_are_rejected_as_amounts(spark, tables, output):
    amount_fields = '"BANCARIOS": 1234.56, "LIMPIEZA": 1234.50, "SEGUROS": 12, "ADMINISTRACION": "7"'
    monthly_json = (
        f'[{{"Nombre del consorcio": "Sol", "Mes": "mayo", {amount_fields}}}]'
    )
    extraordinary_json = json.dumps([make_work_record("Sol", "mayo", 5)])
    files = [(1, "servicios", monthly_json), (2, "extraordinarios", extraordinary_json)]
    input_dir = tables(consorcio=[(1, "Sol")], archivo_gastos=files)
    loaded_df = imports.import_monthly_charges(spark, input_dir, output)
    assert collect_sorted_tuples(loaded_df, "concepto", "importe") == [
        ("ADMINISTRACION", 7)
    ]
    quarantine_df = Store(spark, output).read("monthly_charges_quarantine")
    assert collect_sorted_tuples(quarantine_df, "reason") == [("BAD_AMOUNT",)] * 3
    assert (
        imports.import_extraordinary_charges(spark, input_dir, output).first().status
        == "INVALID"
    )


def test_due_day_is_clamped_to_last_day_of_month(spark, tables, output):
    files = [(1, "servicios", json.dumps([make_record("Sol", "febrero")]))]
    books = Books.open(spark, tables(consorcio=[(1, "Sol")], archivo_gastos=files))
    warehouse = Warehouse(books, output)
    import_monthly_charges(
        books.table("archivo_gastos"), warehouse, 2025, due_days=(15, 30)
    )
    due_dates = collect_sorted_tuples(
        warehouse.books.statements, "first_due", "second_due"
    )
    assert due_dates == [(date(2025, 2, 15), date(2025, 2, 28))]
    assert warehouse.books.charges.isEmpty()


def test_monthly_load_parses_input_files_once(spark, waiting, monkeypatch):
    scanned_files = []
    original_parquet = DataFrameWriter.parquet

    def spy(writer, *args, **kwargs):
        scanned_files.extend(writer._df.inputFiles())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    imports.import_monthly_charges(spark, waiting)
    assert sum("archivo_gastos" in file for file in scanned_files) == 1


def test_file_import_leaves_no_input_copies_in_checkpoint_dir(
    spark, tables, tmp_path, output
):
    scratch_dir = Path(new_scratch_path(spark, "any")).parent
    before = set(scratch_dir.glob("*"))
    (tmp_path / "people").write_text("header\nAna;Paz;7;a@x.test;;;0\n")
    assert (
        imports.import_people(spark, tables(), output, str(tmp_path / "people")).count()
        == 1
    )
    assert set(scratch_dir.glob("*")) == before


def test_month_end_close_issues_statements_from_loaded_tables(
    spark, waiting, output, monkeypatch
):
    def close(**kwargs):
        return collect_sorted_tuples(
            billing.month_end_close(spark, waiting, output, **kwargs)
        )

    run_with_failing_step(monkeypatch, loading, "import_bank_payments", close)
    assert "statements/2025-10" not in Store(spark, output)
    # Mar's unit paid 100 of 500 between the due dates; Sol's paid nothing.
    assert close() == [
        (None, "mar", 1, 1, 1000, 0, 500, 100, 8, 408),
        (1, "sol", 1, 1, 100, 30, 100, 0, 5, 135),
        (2, None, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    october_snapshot = Store(spark, output)
    assert close(month=9)[:2] == [
        (None, "mar", 1, 0, 0, 0, 0, 0, 0, 0),
        (1, "sol", 1, 1, 30, 0, 30, 0, Decimal("1.50"), Decimal("31.50")),
    ]
    for dataset in ("statements/2025-10", "financial_states/2025-10"):
        assert Store(spark, output).paths(dataset) == october_snapshot.paths(dataset)
        assert october_snapshot.read(dataset).count() == 2


def test_retry_recovers_rejected_records_idempotently(
    spark, waiting, output, monkeypatch
):
    def run_retry(**kwargs):
        kwargs["options"] = loading.LoadOptions(first_due_day=5)
        return collect_sorted_tuples(
            imports.retry_rejected_records(spark, waiting, output, **kwargs)
        )

    def collect_table_state():
        table_names = (
            "unidad_funcional",
            "gasto",
            "holders_quarantine",
            retry.QUARANTINE_TABLE,
        )
        return [
            collect_sorted_tuples(Store(spark, output).read(name))
            for name in table_names
        ]

    run_with_failing_step(monkeypatch, retry, "retry_extraordinary_charges", run_retry)
    assert run_retry() == [
        ("extraordinarios", 2, 1, "INVALID", "LOADED", None, 200),
        ("extraordinarios", 2, 2, "INVALID", "REPEATED", None, None),
        ("extraordinarios", 2, 3, "NO_STATEMENT", "LOADED", None, 40),
        ("extraordinarios", 2, 4, "INVALID", "NO_STATEMENT", None, None),
        ("extraordinarios", 2, 5, "INVALID", "INVALID", None, None),
        ("vinculos", 2, 1, "NO_UNIT", "LINKED", 20, None),
        ("vinculos", 4, 1, "NO_PERSON", "CONFLICT", None, None),
        ("vinculos", 5, 1, "NO_UNIT", "NO_PERSON", None, None),
    ]
    units, charges, rejected_holders, rejected_charges = state_after_retry = (
        collect_table_state()
    )
    assert [unit[-1] for unit in units] == [10, 20]
    assert sorted(charge[3] for charge in charges) == [30, 40, 60, 200, 800]
    assert [row[-1] for row in rejected_holders] == [
        "CONFLICT",
        "NO_PERSON",
        "MALFORMED",
    ]
    assert [row[-1] for row in rejected_charges] == [
        "NO_STATEMENT",
        "BAD_AMOUNT",
        "BROKEN_FILE",
    ]
    assert collect_sorted_tuples(Books.open(spark, output).statements, "first_due")[
        -1
    ] == (
        date(2025, 10, 5),
    )

    assert [row[3:5] for row in run_retry(load_first=False)] == [
        ("NO_STATEMENT",) * 2,
        ("INVALID",) * 2,
        ("NO_PERSON",) * 2,
    ]
    assert collect_table_state() == state_after_retry
