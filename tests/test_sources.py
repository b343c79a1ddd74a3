"""Tests for reading files and publishing results. All malformed files are synthetic."""

import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from prorrata import Books, Store
from prorrata.sources import files, filesystem, json_arrays
from prorrata.sources import store as store_module
from prorrata.sources.delimited import FileLayout
from prorrata.sources.runs import ResumableRun, StepFailed
from prorrata.sources.scratch import materialize, new_scratch_path, temporary_tables
from tests.compare import collect_sorted_tuples


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    large_file_lines = [f"línea {n}" if n % 7 else "" for n in range(1, 2000)]
    (tmp_path / "a.csv").write_text(
        "\n".join(large_file_lines) + "\n", encoding="utf-8"
    )
    (tmp_path / "b.csv").write_bytes("x;y\r\n\r\nz".encode("utf-8-sig"))
    os.utime(tmp_path / "b.csv", (1, 1))
    lines = collect_sorted_tuples(
        files.read_lines(spark, str(tmp_path)), "id_linea", "nro_linea", "linea"
    )
    expected = [*enumerate(["x;y", "", "z"], 1), *enumerate(large_file_lines, 1)]
    assert lines == [(line_id, *line) for line_id, line in enumerate(expected, 1)]


def test_parser_treats_quotes_as_literals_and_skips_multiline_headers(spark):
    raw_lines = ["title", "a||b", '"x||y"', " 1 ||", "1||2||3", ""]
    lines = spark.createDataFrame(
        enumerate(raw_lines, 1), "nro_linea int, linea string"
    )
    parsed = FileLayout(("a", "b"), separator="||", first_row=3).parse(lines)
    assert collect_sorted_tuples(parsed, "nro_linea", "well_formed", "a", "b") == [
        (3, True, '"x', 'y"'),
        (4, True, "1", None),
        (5, False, None, None),
        (6, False, None, None),
    ]


def test_read_records_parses_only_valid_json_arrays(spark):
    invalid = [
        '[{"k": "1"}, {"k"',
        '{"k": 1}',
        '[{"k": 1}] x',
        "[{'k': 1}]",
        "[],[]",
        "null",
        "",
    ]
    contents = [' [{"k": "1", "K": "2"}, 7, null, {"k": "ñ"}]\n', "[]", *invalid]
    documents = spark.createDataFrame(
        enumerate(contents), "id_archivo int, contenido string"
    )
    records = json_arrays.read_records(
        documents, json_arrays.build_string_schema(["k"])
    )
    assert collect_sorted_tuples(records, "id_archivo", "record_no", "record.k") == [
        *[(0, 1, "1"), (0, 2, None), (0, 3, None), (0, 4, "ñ")],
        *[(file_id, None, None) for file_id, _ in enumerate(invalid, 2)],
    ]


def fail(*_):
    raise OSError("disk full")


def test_failed_publish_leaves_datasets_unchanged(spark, output):
    store = Store(spark, output)
    store.publish("first", replace={"a": spark.range(2)}, append={"b": spark.range(1)})
    with pytest.raises(OSError):
        store.publish(
            "second", {"a": spark.range(9)}, {"b": spark.range(9)}, export={"c": fail}
        )
    reopened = Store(spark, output)
    assert (reopened.labels, reopened.read("a").count(), "c" in reopened) == (
        ["first"],
        2,
        False,
    )

    reopened.publish(
        "third", replace={"a": spark.range(3)}, append={"b": spark.range(1)}
    )
    assert (reopened.read("a").count(), reopened.read("b").count()) == (3, 2)


def test_store_rejects_concurrent_writer_and_preserves_unrelated_files(spark, output):
    Path(output).mkdir()
    (Path(output) / "notes.txt").write_text("mine")
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.save("a", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.save("a", spark.range(2))
    assert Store(spark, output).read("a").count() == 1
    assert (Path(output) / "notes.txt").read_text() == "mine"


def test_run_resumes_only_if_incomplete_and_parameters_match(spark, output):
    def run_job(parameters, should_fail):
        store, executed_steps = Store(spark, output), []
        run = ResumableRun(store, "job", parameters)
        run.step("one", lambda: (executed_steps.append("one"), store.publish("one")))
        if should_fail:
            with pytest.raises(StepFailed, match="job stopped at two"):
                run.step("two", fail)
        else:
            run.finish(spark.range(1))
        return executed_steps

    assert run_job("a", should_fail=True) == ["one"]
    assert run_job("b", should_fail=True) == ["one"]
    assert run_job("b", should_fail=False) == []
    assert run_job("b", should_fail=False) == ["one"]


def test_books_snapshot_is_isolated_from_later_imports(spark, tables):
    data_dir = tables(consorcio=[(1, "Sol")])
    snapshot = Books.open(spark, data_dir)
    Store(spark, data_dir).save("consorcio", snapshot.table("consorcio").limit(0))
    assert (
        snapshot.consortia.count(),
        Books.open(spark, data_dir).consortia.count(),
    ) == (1, 0)


def test_temporary_tables_removes_only_tables_created_in_context(spark):
    def exists(uri):
        return Path(urlparse(uri).path).exists()

    outer_file = materialize(spark.range(1)).inputFiles()[0]
    with temporary_tables():
        temp_file = materialize(spark.range(1)).inputFiles()[0]
        assert exists(temp_file)
    assert exists(outer_file) and not exists(temp_file)


def test_scratch_path_requires_shared_storage_on_cluster():
    def make_fake_session(master, conf):
        context = SimpleNamespace(
            master=master, applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    shared_path = new_scratch_path(
        make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}), "step"
    )
    assert shared_path.startswith("hdfs:///shared/prorrata-app/step-")
    assert new_scratch_path(make_fake_session("local[2]", {}), "step")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", {}), "step")


def test_compaction_limits_directories_and_reopen_reads_one_manifest(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGED_AT_ONCE", 3)
    store = Store(spark, output)
    for row_id in range(28):
        store.publish(
            "add", append={"a": spark.range(row_id, row_id + 1, numPartitions=1)}
        )
        store.compact("a", sort_by=["id"])
        assert len(store.paths("a")) <= 6

    read_calls, read_text = [], filesystem.read_text
    monkeypatch.setattr(
        filesystem,
        "read_text",
        lambda *args: read_calls.append(args) or read_text(*args),
    )
    reopened = Store(spark, output)
    assert (len(read_calls), len(reopened.paths("a"))) == (1, 2)
    assert collect_sorted_tuples(reopened.read("a")) == [
        (row_id,) for row_id in range(28)
    ]
