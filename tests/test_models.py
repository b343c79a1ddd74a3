"""Tests for the models on holdout months and hand-built cases. The texts are synthetic."""

from pathlib import Path

import numpy as np
import pytest

from prorrata import Store
from prorrata.plans import models
from prorrata.sources.schemas import TABLE_SCHEMAS
from prorrata.sqlspec import build_sql
from tests.compare import connect_duckdb, collect_sorted_tuples

RECEIVED_DATE = "2025-12-31"


def make_modified_copy(data_dir, target_dir: Path, sql: str) -> str:
    """Write a copy of the tables with `sql` applied and rows reordered, and return its path."""
    db = connect_duckdb(data_dir)
    db.execute(sql)
    for name in TABLE_SCHEMAS:
        db.execute(
            f"COPY (FROM {name} ORDER BY hash({name})) TO '{target_dir}/{name}.parquet'"
        )
    return str(target_dir)


def test_risk_meets_auc_and_brier_thresholds_on_holdout_month(
    spark, medium_dir, output
):
    scored_pdf = models.late_payment_risk(spark, medium_dir, output).toPandas()
    late_risks, on_time_risks = (
        scored_pdf.risk[scored_pdf.late == x].to_numpy() for x in (True, False)
    )
    auc = (np.sign(late_risks[:, None] - on_time_risks).mean() + 1) / 2
    brier = ((scored_pdf.risk - scored_pdf.late) ** 2).mean()
    baseline_brier = scored_pdf.late.var(ddof=0)
    assert auc >= 0.8 and brier < baseline_brier
    reported_metrics = Store(spark, output).read("late_risk_quality").first()
    assert tuple(reported_metrics) == pytest.approx((auc, brier, baseline_brier))


def test_risk_does_not_leak_future_payments(spark, awkward_dir, tmp_path, configure):
    scored_df = models.late_payment_risk(spark, awkward_dir)
    expected_labels = connect_duckdb(awkward_dir).sql(
        f"""SELECT id_uf, NOT EXISTS (FROM pago p WHERE p.id_uf = m.id_uf AND importe > 0
                                      AND fecha BETWEEN month_start AND first_due)
            FROM ({build_sql("unit_months")}) m
            WHERE month_start = '2025-09-01' AND first_due IS NOT NULL ORDER BY ALL"""
    )
    assert (
        collect_sorted_tuples(scored_df, "id_uf", "late")
        == expected_labels.fetchall()
        != []
    )
    risks = collect_sorted_tuples(scored_df, "id_uf", "risk")
    assert all(0 <= risk <= 1 for _, risk in risks)

    configure({"spark.sql.shuffle.partitions": "3"})
    delete_future_sql = (
        "DELETE FROM pago WHERE fecha >= '2025-09-01' OR recibido >= '2025-09-01'"
    )
    history_only_df = models.late_payment_risk(
        spark, make_modified_copy(awkward_dir, tmp_path, delete_future_sql)
    )
    assert collect_sorted_tuples(history_only_df, "id_uf", "risk") == risks


def test_risk_scores_unit_without_history(spark, tables):
    data_dir = tables(
        unidad_funcional=[(1, 1)], expensa=[(1, 1, 2025, 9, "2025-09-10")]
    )
    assert collect_sorted_tuples(models.late_payment_risk(spark, data_dir)) == [
        (1, pytest.approx(0.5), True)
    ]


def test_forecast_outperforms_naive_baseline(spark, medium_dir, output):
    forecasts_pdf = (
        models.charge_forecast(spark, medium_dir, output).dropna().toPandas()
    )
    actual = forecasts_pdf.actual.astype(float)
    last_known = forecasts_pdf.last_known.astype(float)
    error = (actual - forecasts_pdf.forecast).abs().sum()
    naive_error = (actual - last_known).abs().sum()
    assert len(forecasts_pdf) > 1000 and error <= 0.9 * naive_error
    reported_metrics = Store(spark, output).read("forecast_errors").first()
    assert tuple(reported_metrics) == pytest.approx(
        (len(forecasts_pdf), error, naive_error)
    )


def test_forecast_covers_every_series_without_leaking_holdout_quarter(
    spark, awkward_dir, tmp_path
):
    forecasts_df = models.charge_forecast(spark, awkward_dir)
    expected = connect_duckdb(awkward_dir).sql(
        f"""WITH amounts AS ({build_sql("category_amounts")}), series AS (
                SELECT id_consorcio, category, anio, unnest([7, 8, 9]) AS mes,
                       arg_max(amount, month_no) AS last_known
                FROM amounts WHERE anio = 2025 AND amounts.mes IN (4, 5, 6) GROUP BY 1, 2, 3)
            SELECT id_consorcio, category, mes, amount, last_known
            FROM series NATURAL LEFT JOIN amounts ORDER BY ALL"""
    )
    assert collect_sorted_tuples(forecasts_df.drop("forecast")) == expected.fetchall()
    assert all(
        0 <= forecast < np.inf
        for (forecast,) in collect_sorted_tuples(forecasts_df, "forecast")
    )
    history_dir = make_modified_copy(
        awkward_dir, tmp_path, "DELETE FROM expensa WHERE anio = 2025 AND mes >= 7"
    )
    history_only_df = models.charge_forecast(spark, history_dir)
    assert collect_sorted_tuples(
        history_only_df.drop("actual")
    ) == collect_sorted_tuples(forecasts_df.drop("actual"))


def test_forecast_follows_global_level_shift_and_ignores_outlier(spark, tables):
    months = [(year, month) for year in range(2021, 2026) for month in range(1, 13)][
        :54
    ]
    statements = [
        (100 * b + n, b, *month) for b in range(5) for n, month in enumerate(months)
    ]

    def get_amount(building, *period):
        spike_factor = 10 if (building, period) == (0, (2025, 6)) else 1
        return spike_factor * (3000 if period >= (2025, 3) else 1000)

    charges = [
        (row[0], row[0], 0, get_amount(*row[1:]), "SEGUROS") for row in statements
    ]
    forecasts = models.charge_forecast(
        spark, tables(expensa=statements, gasto=charges)
    ).collect()
    assert [row.forecast for row in forecasts] == pytest.approx([3000] * 15, rel=0.001)


def test_forecast_learns_seasonality_from_all_prior_years(spark, tables):
    months = [(year, month) for year in (2020, 2021) for month in range(1, 13)] + [
        (2025, 6)
    ]
    statements = [(n, 1, *month) for n, month in enumerate(months)]
    charges = [
        (n, n, 0, 200 if month == 8 else 100, "SEGUROS")
        for n, _, _, month in statements
    ]
    forecasts_df = models.charge_forecast(
        spark, tables(expensa=statements, gasto=charges)
    )
    forecast_by_month = dict(collect_sorted_tuples(forecasts_df, "mes", "forecast"))
    assert forecast_by_month == pytest.approx({7: 100, 8: 200, 9: 100}, rel=0.001)


def test_segments_have_low_inertia_and_are_deterministic(
    spark, medium_dir, tmp_path, output, configure
):
    segments_pdf = (
        models.payer_segments(spark, medium_dir, output).orderBy("id_uf").toPandas()
    )
    expected_features = connect_duckdb(medium_dir).sql(
        """SELECT id_uf, count(*) / 12, sum(days) / sum(n) / 31, avg((n > 1)::INT) FROM (
               SELECT id_uf, count(*) AS n, sum(day(fecha)) AS days FROM pago
               WHERE importe > 0 AND fecha BETWEEN '2024-10-01' AND '2025-09-30'
                 AND id_uf IN (SELECT id FROM unidad_funcional) GROUP BY id_uf, month(fecha))
           GROUP BY ALL ORDER BY ALL"""
    )
    assert np.allclose(
        segments_pdf.drop(columns="segment"), expected_features.fetchall()
    )
    features_pdf = segments_pdf[["regularity", "timing", "splitting"]]
    inertia = (
        (
            (
                features_pdf
                - features_pdf.groupby(segments_pdf.segment).transform("mean")
            )
            ** 2
        )
        .sum()
        .sum()
    )
    assert inertia <= 0.3 * ((features_pdf - features_pdf.mean()) ** 2).sum().sum()
    segment_sizes = collect_sorted_tuples(
        Store(spark, output).read("segment_centres"), "segment", "units"
    )
    assert segment_sizes == [(n, (segments_pdf.segment == n).sum()) for n in range(5)]

    configure({"spark.sql.shuffle.partitions": "3"})
    rerun_df = models.payer_segments(
        spark, make_modified_copy(medium_dir, tmp_path, "SELECT 1")
    )
    assert rerun_df.orderBy("id_uf").toPandas().equals(segments_pdf)


@pytest.mark.parametrize("units", [0, 1, 2])
def test_segmentation_handles_fewer_units_than_segments(spark, tables, units):
    data_dir = tables(
        unidad_funcional=[(n, 1) for n in range(units)],
        pago=[(n, n, f"2025-01-0{n + 1}", 10, RECEIVED_DATE) for n in range(units)],
    )
    assert (
        len({row.segment for row in models.payer_segments(spark, data_dir).collect()})
        == units
    )


def test_injected_anomalies_score_highest_despite_inflation(spark, tables):
    amount_due = {month: 1000 * 2**month for month in range(1, 13)}
    payment_day_by_unit = {1: 5, 2: 25}
    normal_payments = [
        (
            100 * unit + month,
            unit,
            f"2025-{month:02d}-{day + month % 3:02d}",
            amount_due[month],
            RECEIVED_DATE,
        )
        for unit, day in payment_day_by_unit.items()
        for month in amount_due
    ]
    anomalies = {
        "AMOUNT": (1, 1, "2025-03-05", 10 * amount_due[3], RECEIVED_DATE),
        "TIMING": (2, 1, "2025-04-25", amount_due[4], RECEIVED_DATE),
        "NOT_POSITIVE": (3, 2, "2025-05-25", -amount_due[5], RECEIVED_DATE),
        "NO_DATE": (4, 2, None, amount_due[1], RECEIVED_DATE),
        "NO_AMOUNT": (5, None, "2025-06-15", None, RECEIVED_DATE),
    }
    data_dir = tables(
        unidad_funcional=[
            (unit, 1, unit, "PB", "A", 50) for unit in payment_day_by_unit
        ],
        expensa=[(month, 1, 2025, month) for month in amount_due],
        gasto=[(month, month, 0, 2 * amount) for month, amount in amount_due.items()],
        pago=[*normal_payments, *anomalies.values()],
    )
    scored_rows = (
        models.payment_anomaly_scores(spark, data_dir).orderBy("score").collect()
    )
    assert len(scored_rows) == len(normal_payments) + len(anomalies)
    assert {row.reason: row.id for row in scored_rows[-5:]} == {
        reason: row[0] for reason, row in anomalies.items()
    }
    assert scored_rows[-6].score < 1 < 5 < scored_rows[-5].score


def test_every_edge_case_payment_gets_a_finite_score(spark, awkward_dir):
    scores = collect_sorted_tuples(
        models.payment_anomaly_scores(spark, awkward_dir), "id", "score"
    )
    payment_ids = (
        connect_duckdb(awkward_dir).sql("SELECT id FROM pago ORDER BY id").fetchall()
    )
    assert [row[:1] for row in scores] == payment_ids
    assert all(0 <= score < np.inf for _, score in scores)


def test_work_grouping_ignores_spelling_location_and_boilerplate(spark, tables):
    boilerplate = ": según presupuesto aprobado en asamblea, con garantía." * 200
    suffixes = ["", " del frente", " ala norte", " del frente" + boilerplate]
    spellings = {
        "reparacion caneria": [
            "Reparación de cañería",
            "REPARACION CANERIA",
            "Rep. de la cañería",
        ],
        "reparacion ascensor": ["Reparación del ascensor", "Rep. ascensor"],
        "pintura fachada": ["Pintura de fachada", " pintura de la FACHADA"],
    }
    labeled_texts = [
        (kind, x + suffix)
        for kind, variants in spellings.items()
        for x in variants
        for suffix in suffixes
    ]
    labeled_texts += [("sin detalle", None), ("sin detalle", "123")]
    data_dir = tables(
        expensa=[
            (2 * n + k, n, 2025, k + 1)
            for n in range(len(labeled_texts))
            for k in (0, 1)
        ],
        gasto=[
            (2 * n + k, 2 * n + k, 1, n + 1, text, k + 1, 10)
            for n, (_, text) in enumerate(labeled_texts)
            for k in (0, 1)
        ],
    )
    works = (
        models.extraordinary_work_groups(spark, data_dir)
        .orderBy("id_consorcio")
        .collect()
    )
    assert [work.kind for work in works] == [kind for kind, _ in labeled_texts]
    most_expensive = works[11]
    assert (
        most_expensive.billed,
        most_expensive.full_cost,
        most_expensive.median_cost,
    ) == (24, 120, 60)
    assert (
        most_expensive.kind_buildings,
        most_expensive.cost_rank,
        most_expensive.cost_ratio,
    ) == (12, 1, 2)


def test_work_groups_reconcile_with_extraordinary_charges(spark, awkward_dir):
    works_df = models.extraordinary_work_groups(spark, awkward_dir)
    charges_sql = f"FROM ({build_sql('placed_charges')}) WHERE id_tipo_gasto = 1"
    expected = (
        connect_duckdb(awkward_dir)
        .sql(f"SELECT count(*), sum(importe) {charges_sql}")
        .fetchall()
    )
    assert works_df.groupBy().sum("charges", "billed").collect() == expected
