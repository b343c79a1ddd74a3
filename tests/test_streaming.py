"""Tests for stream failures, restarts and micro-batch boundaries. All input files are synthetic."""

import json
import os
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from prorrata import Books, Store
from prorrata.plans import streams
from prorrata.plans.catalog import JOBS
from prorrata.session import run_concurrently
from prorrata.sources import files
from prorrata.sources import store as store_module
from prorrata.sqlspec import build_sql
from prorrata.streaming import imports, job
from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted_tuples

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.fixture(scope="module")
def interrupted(spark, awkward_dir, tmp_path_factory):
    """Return each stream's result and store after one pre-commit and one post-commit failure."""
    root = tmp_path_factory.mktemp("streams")
    original_publish = Store.publish
    failed_batches = set()

    def fail_once(store, label, target_label):
        if label == target_label and (store.folder, label) not in failed_batches:
            failed_batches.add((store.folder, label))
            raise OSError("power cut")

    def flaky_publish(store, label, *args, **kwargs):
        fail_once(store, label, "batch 1")
        original_publish(store, label, *args, **kwargs)
        fail_once(store, label, "batch 2")

    def run_with_restarts(name):
        run_job = partial(JOBS[name], spark, awkward_dir, str(root / name), batches=4)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="power cut"):
                run_job()
        return run_job(), Store(spark, str(root / name))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "publish", flaky_publish)
        patch.setattr(job, "COMPACT_AFTER_BATCHES", 2)
        patch.setattr(store_module, "MERGED_AT_ONCE", 2)
        return dict(
            zip(
                STREAMING_JOBS,
                run_concurrently(
                    spark, (partial(run_with_restarts, name) for name in STREAMING_JOBS)
                ),
            )
        )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restarts_and_compaction_do_not_drop_or_duplicate_rows(
    interrupted, awkward_dir, name
):
    result, store = interrupted[name]
    assert assert_matches_sql(result, name, awkward_dir) > 0
    assert store.labels.count("batch 2") == 1


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_repeated_payment_alerts", "seen_payments"),
        ("stream_overdue_notices", "receipts"),
        ("stream_overdue_notices", "clock"),
    ],
)
def test_per_batch_appends_are_compacted(interrupted, name, table):
    assert len(interrupted[name][1].paths(table)) == 1


def test_people_logs_match_batch_import(interrupted, awkward_dir):
    _, store = interrupted["stream_people_merge"]
    assert_matches_sql(store.read("people_log"), "import_people", awkward_dir)
    assert_matches_sql(store.read("people_errors"), "people_rejects", awkward_dir)
    assert "compact people" in store.labels


def test_invalid_rows_are_quarantined_exactly_once(spark, interrupted, awkward_dir):
    def fetch_expected(query):
        return connect_duckdb(awkward_dir).sql(f"{query} ORDER BY ALL").fetchall()

    quarantined_payments = interrupted["stream_weekly_collection"][1].read("set_aside")
    assert collect_sorted_tuples(quarantined_payments, "id") == fetch_expected(
        f"SELECT id FROM ({build_sql('placed_payments')}) WHERE anio + id_consorcio IS NULL"
    )
    quarantined_lines = interrupted["stream_bank_payments"][1].read(
        "payments_quarantine"
    )
    assert collect_sorted_tuples(quarantined_lines, "id_linea") == fetch_expected(
        f"""SELECT id_linea FROM archivo_pagos ANTI JOIN ({build_sql("bank_lines")}) USING (id_linea)
            WHERE nro_linea > 1"""
    )
    quarantined_records = spark.read.parquet(
        f"{interrupted['stream_charge_files'][1].folder}/quarantine"
    )
    invalid_records = quarantined_records.where(
        "reason IN ('NO_CONSORTIUM', 'BAD_MONTH')"
    )
    assert not quarantined_records.where("reason = 'BROKEN_FILE'").isEmpty()
    assert collect_sorted_tuples(
        invalid_records, "id_archivo", "record_no"
    ) == fetch_expected(
        f"""SELECT id_archivo, record_no FROM ({build_sql("charge_records")})
            WHERE tipo = 'servicios' AND mes + id_consorcio IS NULL"""
    )


def test_late_arriving_payment_merges_two_sessions(spark, tables):
    days = ["2025-01-01", "2025-04-01", "2025-05-17"]
    on_time_payments = [(n, 7, day, 10, day) for n, day in enumerate(days)]
    data_dir = tables(pago=[*on_time_payments, (9, 7, "2025-02-15", 10, "2026-01-01")])
    assert collect_sorted_tuples(
        streams.stream_payment_spells(spark, data_dir, batches=2)
    ) == [
        (7, date(2025, 1, 1), date(2025, 4, 1), 3, 30),
        (7, date(2025, 5, 17), date(2025, 5, 17), 1, 10),
    ]


def test_replay_rejects_resume_with_different_batch_count(
    spark, interrupted, awkward_dir
):
    _, store = interrupted["stream_payment_spells"]
    with pytest.raises(ValueError, match="in 4 batches"):
        streams.stream_payment_spells(spark, awkward_dir, store.folder, batches=5)


def test_empty_input_returns_no_rows(spark, tables):
    results = run_concurrently(
        spark,
        (partial(JOBS[name], spark, tables(), batches=1) for name in STREAMING_JOBS),
    )
    assert [result.count() for result in results] == [0] * len(STREAMING_JOBS)


def write_input_file(input_dir, name, text, second):
    input_dir.mkdir(exist_ok=True)
    (input_dir / name).write_bytes(text.encode())
    os.utime(input_dir / name, (1_750_000_000 + second,) * 2)


def test_bank_files_are_loaded_incrementally(spark, tables, tmp_path, output):
    books = Books.open(spark, tables())
    input_dir = tmp_path / "inbox"
    contents = [
        "id\r\n1,01/09/2025,,10\r\n2,01/09/2025,,5\r\n",
        "id\n1,02/09/2025,,12\n2,never,,9",
    ]
    for index, text in enumerate(contents):
        write_input_file(input_dir, f"{index}.csv", text, index)
        loader = imports.BankPayments(books, Store(spark, output))
        loader.catch_up(files.stream_lines(spark, str(input_dir)))
    assert collect_sorted_tuples(loader.result()) == [
        (1, None, date(2025, 9, 2), 12, 2, True),
        (2, None, date(2025, 9, 1), 5, 1, False),
    ]
    quarantine = loader.store.read("payments_quarantine")
    assert collect_sorted_tuples(quarantine, "nro_linea", "reason") == [(3, "BAD_DATE")]


def test_split_bank_files_with_same_mtime_match_batch_import(
    spark, configure, tables, tmp_path, output
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    data_dir, input_dir = tables(), tmp_path / "inbox"
    loader = imports.BankPayments(Books.open(spark, data_dir), Store(spark, output))
    large_csv = "".join(f"{1 + n % 2},01/09/2025,,{n}\n" for n in range(500))
    for name, lines in (("b.csv", "1,01/09/2025,,20\n"), ("a.csv", large_csv)):
        write_input_file(input_dir, name, f"id\n{lines}", second=0)
        loader.catch_up(files.stream_lines(spark, str(input_dir)))
    imported = JOBS["import_bank_payments"](spark, data_dir, path=str(input_dir))
    assert collect_sorted_tuples(
        loader.result(), *imported.columns
    ) == collect_sorted_tuples(imported)
    assert collect_sorted_tuples(imported, "id", "importe") == [(1, 20), (2, 499)]


def test_split_and_late_deliveries_match_batch_import(spark, tables, tmp_path, output):
    existing_person = (1, "Old", "Name", "old@x.test", None, None, 1)
    data_dir = tables(persona=[existing_person])
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    loader = imports.PeopleMerge(Books.open(spark, data_dir), Store(spark, output))
    for index, (delivery_id, dnis) in enumerate(
        [(5, "1234"), (5, "123"), (2, "345"), (5, "1")]
    ):
        lines = "".join(f"A;B;{dni};d{delivery_id}@x.test;;;0\n" for dni in dnis)
        write_input_file(
            input_dir / f"entrega={delivery_id}",
            f"{index}.csv",
            f"header\n{lines}",
            index,
        )
        loader.catch_up(files.stream_lines(spark, str(input_dir)))
    assert collect_sorted_tuples(
        loader.result(), "dni", "email", "last_entrega", "merges"
    ) == [
        (1, "old@x.test", None, 0),
        (3, "d2@x.test", 2, 1),
        (4, "d5@x.test", 5, 2),
        (5, "d2@x.test", 2, 1),
    ]
    assert collect_sorted_tuples(loader.store.read("people_withdrawn")) == [
        (1, 5),
        (2, 5),
        (3, 5),
    ]
    JOBS["import_people"](spark, data_dir, data_dir, str(input_dir))
    imported = Books.open(spark, data_dir).people
    assert collect_sorted_tuples(
        loader.result(), *imported.columns
    ) == collect_sorted_tuples(imported)


def test_running_stream_applies_corrected_charge_files(spark, tables, tmp_path, output):
    def build_charge_json(**amounts):
        return json.dumps(
            [{"Nombre del consorcio": "Sol", "Mes": "mayo", **amounts}], indent=2
        )

    books = Books.open(spark, tables(consorcio=[(1, "Sol")]))
    input_dir = tmp_path / "inbox"
    write_input_file(
        input_dir, "z.json", build_charge_json(LIMPIEZA="100", SEGUROS="50"), second=0
    )
    loader = imports.ChargeFiles(books, Store(spark, output), year=2024)
    queries = loader.start(files.stream_documents(spark, str(input_dir)))
    try:
        queries[0].processAllAvailable()
        write_input_file(
            tmp_path / "draft", "a.json", build_charge_json(LIMPIEZA="120"), second=1
        )
        (tmp_path / "draft" / "a.json").rename(input_dir / "a.json")
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_tuples(loader.result().drop("id_archivo")) == [
        (1, 2024, 5, 1, 120, 2, -30)
    ]
