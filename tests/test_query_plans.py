"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re
from pathlib import Path

import pytest

from prorrata.audits import stored_tables
from prorrata.operators import joins
from prorrata.plans.catalog import JOBS
from prorrata.session import INITIAL_PARTITIONS_KEY
from prorrata.sources.books import Books
from tests.compare import assert_matches_sql, get_physical_plan


def get_job_plan(spark, name, data_dir, **parameters):
    return get_physical_plan(JOBS[name](spark, data_dir, **parameters))


@pytest.fixture(autouse=True)
def as_if_every_table_were_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.mark.parametrize(
    "name",
    [
        "weekly_cash_flow",
        "monthly_by_department",
        "top_debtors_in_dollars",
        "payment_intervals",
        "payment_application",
        "audit_sample",
        "late_payment_dollar_loss",
        "consortium_name_suggestions",
    ],
)
def test_range_grid_and_fuzzy_joins_are_equi_joins(spark, small_dir, name):
    assert not re.search("Cartesian|NestedLoop", get_job_plan(spark, name, small_dir))


@pytest.mark.parametrize(
    "name",
    ["weekly_cash_flow", "monthly_by_department", "top_months", "financial_state"],
)
def test_payment_scan_pushes_down_date_filter_and_prunes_columns(
    spark, small_dir, name
):
    (scan,) = re.findall(
        r"FileScan .*pago\.parquet.*", get_job_plan(spark, name, small_dir)
    )
    assert re.search(r"PushedFilters: \[[^]]*LessThanOrEqual\(fecha", scan)
    assert "ReadSchema: struct<id_uf:bigint,fecha:date,importe:decimal(18,2)>" in scan


def test_consortium_filter_is_pushed_down(spark, small_dir):
    plan = get_job_plan(spark, "top_debtors", small_dir, consortium=3)
    scans = re.findall(r"FileScan .*(?:expensa|unidad_funcional)\.parquet.*", plan)
    assert scans and all("EqualTo(id_consorcio,3)" in scan for scan in scans)


@pytest.mark.parametrize(
    "name",
    [
        "top_debtors",
        "top_debtors_month_by_month",
        "collection_punctuality",
        "weekly_cash_flow",
    ],
)
def test_payments_are_partially_aggregated_before_first_shuffle(spark, small_dir, name):
    above_scan, _ = re.split(
        r"FileScan .*pago\.parquet", get_job_plan(spark, name, small_dir)
    )
    below_shuffle = above_scan.rpartition("Exchange")[2]
    assert "partial_sum" in below_shuffle and "Join" not in below_shuffle


@pytest.mark.parametrize("name", ["integrity_audit", "late_payment_dollar_loss"])
def test_payments_use_single_salted_join_for_unit_and_month(spark, small_dir, name):
    plan = get_job_plan(spark, name, small_dir)
    shuffles = re.findall(r"Exchange hashpartitioning\((id_uf.*)\)", plan)
    assert sum("_part" in keys for keys in shuffles) == 2


def test_paying_unit_count_avoids_aggregating_by_unit_and_month(spark, awkward_dir):
    plan = get_job_plan(spark, "collection_punctuality", awkward_dir)
    groupings = re.findall(r"Aggregate\(keys?=\[([^]]*)\]", plan)
    assert groupings and not any(
        "id_consorcio" in keys and "id_uf" in keys for keys in groupings
    )


def test_books_open_sets_partition_size_defaults_only_when_unset(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100m")
    Books.open(session, awkward_dir)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "100m"


@pytest.mark.parametrize(
    "name",
    [
        "weekly_cash_by_consortium",
        "weekly_cash_flow",
        "consortium_cash_position",
        "statement_calendar_gaps",
    ],
)
def test_units_are_repartitioned_by_consortium_before_aggregation(
    spark, awkward_dir, name
):
    plan = get_job_plan(spark, name, awkward_dir)
    child_node = re.findall(r"keys=\[id_consorcio.*partial_sum\(paid#.*\n(.*)", plan)[
        -1
    ]
    assert "Exchange hashpartitioning(id_consorcio" in child_node


def test_integrity_audit_collects_billed_month_numbers_instead_of_structs(
    spark, awkward_dir
):
    plan = get_job_plan(spark, "integrity_audit", awkward_dir)
    assert "collect_set(month" in plan and "collect_list(struct" not in plan


def test_payment_intervals_shuffles_only_for_sort_after_windows(spark, awkward_dir):
    above_windows = get_job_plan(spark, "payment_intervals", awkward_dir).partition(
        "Window"
    )[0]
    assert re.findall(r"Exchange (\w+)", above_windows) == ["rangepartitioning"]


def test_top_debtors_reads_statement_totals_instead_of_scanning_charges(
    spark, small_dir
):
    assert "gasto.parquet" not in get_job_plan(spark, "top_debtors", small_dir)


def test_dollar_conversion_does_not_shuffle_payments(spark, small_dir):
    plan = get_job_plan(spark, "payments_in_dollars", small_dir)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "weekly_cash_flow",
        "weekly_cash_flow_filtered",
        "top_months",
        "top_debtors",
        "collection_punctuality",
    ],
)
def test_exceeding_id_threshold_disables_broadcast_and_preserves_results(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MOST_IDS_TO_BROADCAST", 0)
    result = JOBS[name](spark, awkward_dir)
    assert "Broadcast" not in get_physical_plan(result)
    assert_matches_sql(result, name, awkward_dir)


def test_shuffle_partition_count_scales_with_payment_table_size(
    spark, awkward_dir, monkeypatch
):
    session = spark.newSession()
    size_bytes = Path(awkward_dir, "pago.parquet").stat().st_size

    def get_partition_counts(target):
        monkeypatch.setattr(
            "prorrata.session.STORED_BYTES_PER_PARTITION", size_bytes // target
        )
        plan = get_job_plan(session, "weekly_cash_flow", awkward_dir)
        return set(
            re.findall(r"Exchange hashpartitioning\(id_uf.*, (\d+)\), ENSURE", plan)
        )

    assert [get_partition_counts(target) for target in (2, 9, 18)] == [
        {"4"},
        {"9"},
        {"18"},
    ]
    result = JOBS["weekly_cash_flow"](session, awkward_dir)
    assert_matches_sql(result, "weekly_cash_flow", awkward_dir)
    session.conf.set(INITIAL_PARTITIONS_KEY, "5")
    assert get_partition_counts(27) == {"5"}


def test_cash_position_merges_months_without_full_outer_join(spark, awkward_dir):
    result = JOBS["consortium_cash_position"](spark, awkward_dir)
    assert "FullOuter" not in get_physical_plan(result)
    assert assert_matches_sql(result, "consortium_cash_position", awkward_dir) > 0


def test_calendar_gaps_aggregates_only_payments_in_missing_months(
    spark, tables, monkeypatch
):
    data_dir = tables(
        unidad_funcional=[(1, 1), (2, 2)],
        expensa=[(1, 1, 2025, 1), (2, 1, 2025, 3), (3, 2, 2025, 2)],
        pago=[
            (1, 1, "2025-01-31", "1", "2025-12-31"),
            (2, 1, "2025-02-01", "2", "2025-12-31"),
            (3, 2, "2025-02-01", "4", "2025-12-31"),
            (4, None, "2025-02-01", "8", "2025-12-31"),
        ],
    )
    aggregated_ids = []

    def spy_monthly_collections(books, original=stored_tables.monthly_collections):
        aggregated_ids.extend(payment.id for payment in books.payments.collect())
        return original(books)

    monkeypatch.setattr(stored_tables, "monthly_collections", spy_monthly_collections)
    result = JOBS["statement_calendar_gaps"](spark, data_dir)
    assert assert_matches_sql(result, "statement_calendar_gaps", data_dir) == 1
    assert aggregated_ids == [2]
