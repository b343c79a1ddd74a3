"""Tests comparing sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from prorrata import Store
from prorrata.plans import analytics
from tests.compare import connect_duckdb, collect_sorted_tuples
from tests.tables import make_staged_lines


def test_paying_unit_estimates_are_within_five_percent(spark, medium_dir):
    units_by_period = defaultdict(list)
    query = "SELECT id_uf, fecha FROM pago WHERE importe > 0 AND id_uf + day(fecha) IS NOT NULL"
    for unit_id, day in connect_duckdb(medium_dir).sql(query).fetchall():
        for period in (
            f"{day:%Y-%m}",
            f"{day:%Y}-Q{(day.month + 2) // 3}",
            f"{day:%Y}",
            "ALL",
        ):
            units_by_period[period].append(unit_id)
    estimates = analytics.approx_paying_units(spark, medium_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(units_by_period)
    for row in estimates:
        assert row.payments == len(units_by_period[row.period])
        assert row.paying_units == pytest.approx(
            len({*units_by_period[row.period]}), rel=0.05, abs=2
        )


def test_high_cardinality_estimates_ignore_input_order_and_duplicates(
    spark, tables, output
):
    def estimate_paying_units(unit_ids):
        rows = [
            (n, x, f"2025-0{x % 2 + 1}-01", 1, "2025-03-01")
            for n, x in enumerate(unit_ids)
        ]
        estimates = analytics.approx_paying_units(spark, tables(pago=rows), output)
        return dict(collect_sorted_tuples(estimates, "period", "paying_units"))

    baseline = estimate_paying_units(range(100_000))
    assert (baseline["2025-01"], baseline["ALL"]) == pytest.approx(
        (50_000, 100_000), rel=0.05
    )
    assert (
        estimate_paying_units([*reversed(range(100_000)), *range(20_000)]) == baseline
    )
    sketches = Store(spark, output).read("unit_sketches").collect()
    assert [len(row.sketch) < 132_000 for row in sketches] == [True, True]


def test_quantiles_are_input_values_within_rank_error_bound(spark, tables):
    large_group = [
        (
            n,
            1,
            "2025-01-01",
            Decimal(n * n % 999_983 - 5000) / 100,
            f"2025-01-{n % 28 + 1:02d}",
        )
        for n in range(150_000)
    ]
    small_group = [(-1, 1, "2025-02-05", "9999999999999999.99", "2025-02-01")]
    rows_with_nulls = [
        (-2, 1, "2025-03-01", None, "2025-03-01"),
        (-3, 1, None, 5, "2025-03-01"),
    ]
    data_dir = tables(pago=large_group + small_group + rows_with_nulls)
    exact = connect_duckdb(data_dir).sql(
        """SELECT (month(fecha), measure), list(x ORDER BY x) FROM (
               SELECT fecha, unnest(['AMOUNT', 'ARRIVAL_DAYS']) AS measure,
                      unnest([importe, recibido::DATE - fecha]) AS x FROM pago)
           WHERE fecha IS NOT NULL AND x IS NOT NULL GROUP BY ALL"""
    )
    groups = dict(exact.fetchall())
    estimates = analytics.approx_payment_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups) == 5
    for row in estimates:
        values = groups[row.mes, row.measure]
        assert (row.n, row.minimum, row.maximum) == (len(values), values[0], values[-1])
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank / row.n <= quantile + 0.005
                and upper_rank / row.n >= quantile - 0.005
            )


def test_finds_frequent_accounts_when_cardinality_exceeds_sketch_capacity(
    spark, tables
):
    counts = Counter({f"rare{n}": 1 for n in range(70_000)})
    counts.update({"garage": 29_000, "just above": 205, "just below": 95})
    lines = [f"x,y, {key} ,z" for key in counts.elements()] + [
        "x,y, ,z",
        "x,y,garage",
    ] * 300
    data_dir = tables(
        archivo_pagos=make_staged_lines(lines[::2] + lines[1::2], "2025-09-01")
    )
    frequent_accounts = analytics.approx_frequent_accounts(spark, data_dir).collect()
    assert sorted(row.bank_key for row in frequent_accounts) == ["garage", "just above"]
    for key, estimate, total in frequent_accounts:
        assert total == counts.total()
        assert abs(estimate - counts[key]) <= total / 1000


def test_empty_input_returns_no_frequent_accounts(spark, tables):
    assert analytics.approx_frequent_accounts(spark, tables()).collect() == []
