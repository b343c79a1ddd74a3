"""Tests for the command-line interface."""

from datetime import date

from prorrata import cli
from prorrata.plans.catalog import JOBS
from tests.compare import collect_sorted_tuples


def test_every_job_has_a_subcommand_with_its_parameters():
    parser = cli.build_parser()
    for name in JOBS:
        assert parser.parse_args([name, "data"]).job == name
    options = ["--last-day", "2024-05-31", "--holder", "7", "--no-only-with-interval"]
    args = parser.parse_args(["run_all_reports", "data", *options])
    assert (args.last_day, args.holder, args.only_with_interval) == (
        date(2024, 5, 31),
        7,
        False,
    )
    assert (
        parser.parse_args(["full_load", "data", "--people", "in.csv"]).people
        == "in.csv"
    )


def test_runs_job_with_options_and_saves_result(spark, tables, output):
    data_dir = tables(pago=[(n, 1, "2025-01-01", 40, "2025-01-01") for n in range(6)])
    cli.main(
        [
            "audit_sample",
            data_dir,
            "--interval",
            "100",
            "--start",
            "40",
            "--save",
            output,
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(output), "id", "hits") == [
        (0, 1),
        (3, 1),
        (5, 1),
    ]
