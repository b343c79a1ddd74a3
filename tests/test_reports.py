"""Tests for report parameters, sort order and XML output. All personal data is synthetic."""

import gzip
import logging
import time
from datetime import date
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree

import pytest

from prorrata import Store
from prorrata.plans import reports
from prorrata.reports import all_reports, intervals, payment_history
from prorrata.sources.runs import StepFailed
from prorrata.sqlspec import build_sql
from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted_tuples

RECEIVED_DATE = "2025-12-31"


@pytest.fixture
def building(tables):
    """Create three units, two ordinary charges and one extraordinary charge for January 2025."""
    return tables(
        consorcio=[(1, "Sol & <Mar>")],
        persona=[
            (10, ' Ñ"a" ', "O'&<\t\x01", None, "", None, 1),
            (20, None, "Paz", "p@x.test"),
        ],
        unidad_funcional=[
            (1, 1, 1, "PB", "a ", "60", 10),
            (2, 1, 2, "1", None, "40", 20),
            (3, 1, 3, "1", "B", "0", 20),
        ],
        expensa=[(1, 1, 2025, 1, "2025-01-10", "2025-01-20")],
        gasto=[(1, 1, 0, "700"), (2, 1, 0, "200"), (3, 1, 1, "100")],
        pago=[
            (1, 1, "2024-12-31", "5", RECEIVED_DATE),
            (2, 1, "2025-01-11", "100", RECEIVED_DATE),
            (3, 1, "2025-01-21", "100", RECEIVED_DATE),
            (4, 2, "2025-01-01", "0", RECEIVED_DATE),
            (5, None, "2025-01-06", "7", RECEIVED_DATE),
        ],
    )


def documents(spark, output, dataset):
    (dataset_dir,) = Store(spark, output).paths(dataset)
    return [
        ElementTree.parse(file).getroot()
        for file in sorted(Path(dataset_dir).glob("*.xml"))
    ]


def list_history_files(spark, output):
    (dataset_dir,) = Store(spark, output).paths("payment_history_xml")
    return sorted(Path(dataset_dir).glob("part-*"))


def test_weeks_split_at_year_boundary_and_payments_count_once_per_charge(
    spark, building
):
    assert reports.weekly_cash_flow(spark, building).collect() == [
        (2024, 53, date(2024, 12, 31), date(2024, 12, 31), 0, 0, 0, 150, 0),
        (2025, 1, date(2025, 1, 1), date(2025, 1, 1), 0, 0, 0, 150, 0),
        (2025, 2, date(2025, 1, 6), date(2025, 1, 11), 200, 100, 300, 150, 300),
        (2025, 4, date(2025, 1, 21), date(2025, 1, 21), 200, 100, 300, 150, 600),
    ]


def test_weekly_filters_affect_totals_but_not_date_bounds(spark, building):
    ordinary = reports.weekly_cash_flow(
        spark, building, date(2025, 1, 2), date(2025, 1, 11), 1, 0
    )
    week = (2025, 2, date(2025, 1, 6), date(2025, 1, 11))
    assert collect_sorted_tuples(ordinary) == [(*week, 200, 0, 200, 200, 200)]
    assert reports.weekly_cash_flow(spark, building, consortium=2).isEmpty()


def test_department_pivot_columns_match_month_range(spark, building):
    pivoted = reports.monthly_by_department(
        spark, building, first_month=1, last_month=1
    )
    assert pivoted.columns == ["departamento", "enero"]
    assert pivoted.collect() == [(None, 0), ("A", 200), ("B", 0)]
    with pytest.raises(ValueError):
        reports.monthly_by_department(spark, building, first_month=5, last_month=4)


@pytest.mark.parametrize(
    "mode, expected",
    [
        ("GASTOS", [("MAYORES_GASTOS", 1, 2025, 1, "January", 1000, 3)]),
        ("INGRESOS", [("MAYORES_INGRESOS", 1, 2025, 1, "January", 200, 3)]),
        ("OTRO", []),
    ],
)
def test_top_months_modes(spark, building, mode, expected):
    assert (
        reports.top_months(spark, building, mode=mode, language="en").collect()
        == expected
    )


@pytest.mark.parametrize(
    "name, parameters, same_as",
    [
        (
            "monthly_by_department",
            {"consortium": 2},
            {"unidad_funcional": "id_consorcio = 2"},
        ),
        (
            "collection_by_expense_type",
            {"consortium": 2},
            {"expensa": "id_consorcio = 2"},
        ),
        ("top_months", {"consortium": 2}, {"expensa": "id_consorcio = 2"}),
        ("top_debtors", {"month": 3}, {"expensa": "mes = 3"}),
        ("top_debtors", {"year": 2024}, {"expensa": "anio = 2024"}),
        ("top_debtors", {"consortium": 2}, {"expensa": "id_consorcio = 2"}),
        ("payment_intervals", {"consortium": 1}, {"expensa": "id_consorcio = 1"}),
        ("payment_intervals", {"holder": 100}, {"persona": "dni = 100"}),
    ],
)
def test_report_filter_is_equivalent_to_filtering_input(
    spark, awkward_dir, name, parameters, same_as
):
    result = getattr(reports, name)(spark, awkward_dir, **parameters)
    assert assert_matches_sql(result, name, awkward_dir, **same_as) > 0


def test_debtors_are_retained_when_exchange_rates_are_missing(spark, building):
    converted = reports.top_debtors_in_dollars(spark, building)
    assert collect_sorted_tuples(
        converted, "puesto", "total_pendiente", "rate", "total_pendiente_usd"
    ) == [
        (1, 428, None, None),
        (2, 420, None, None),
        (3, 0, None, None),
    ]


def test_debtors_xml_round_trips(spark, building, output):
    rows = reports.top_debtors_xml(spark, building, output).orderBy("puesto").collect()
    (root,) = documents(spark, output, "top_debtors_xml")
    assert (root.tag, [element.tag for element in root]) == (
        "TopMorosos",
        ["Moroso"] * 3,
    )
    assert root[0].attrib == {
        "UF": "1",
        "DNI": "10",
        "NombreCompleto": ' Ñ"a"  O\'&<\t\N{REPLACEMENT CHARACTER}',
        "Telefono": "",
        "PendienteExpensa": "400.00000000",
        "Morosidad": "28.00000000",
        "TotalPendiente": "428.00000000",
        "Anio": "2025",
        "Mes": "1",
    }
    assert (root[2].get("NombreCompleto"), root[2].get("Morosidad")) == (
        " Paz",
        "0.00000000",
    )
    for row, element in zip(rows, root, strict=True):
        assert ElementTree.fromstring(row.xml).attrib == element.attrib
        assert [row.uf, row.morosidad] == [
            Decimal(element.get(x)) for x in ("UF", "Morosidad")
        ]


def test_payment_intervals_are_sorted_by_consortium_unit_and_date(spark, awkward_dir):
    df = reports.payment_intervals(spark, awkward_dir)
    sort_keys = ("consorcio", "nro_uf", "pago_actual")
    assert [
        tuple(row[name] for name in sort_keys) for row in df.collect()
    ] == collect_sorted_tuples(df, *sort_keys)


@pytest.mark.parametrize(
    "statement, parameters",
    [
        ("payment_intervals", {}),
        ("payment_intervals_of_year", {"year": 2025, "only_with_interval": False}),
    ],
)
def test_history_xml_preserves_rows_and_order_when_chunked(
    spark, awkward_dir, output, monkeypatch, statement, parameters
):
    monkeypatch.setattr(intervals, "ROWS_PER_PIECE", 7)
    summary = reports.payment_history_xml(spark, awkward_dir, output, **parameters)
    roots = documents(spark, output, "payment_history_xml")
    assert len(roots) > 1 and {root.tag for root in roots} == {
        "AnalisisIntervalosPagos"
    }
    written_rows = [
        unit.attrib | payment.attrib
        for root in roots
        for unit in root.findall("AnalisisPagos")
        for payment in unit.findall("HistorialPagos/Pago")
    ]
    expected = connect_duckdb(awkward_dir).sql(
        f"""SELECT dni AS DNI, propietario AS Nombre, consorcio AS Consorcio,
                   departamento AS Departamento, nro_uf AS NroUF, total_pagos_uf AS TotalPagos,
                   coalesce(promedio_dias_entre_pagos_uf, 0) AS PromedioDiasEntrePagos,
                   coalesce(promedio_dias_demora_uf, 0) AS PromedioDiasDemora,
                   anio AS Anio, mes AS Mes, vencimiento AS Vencimiento,
                   pago_anterior AS FechaPagoAnterior,
                   pago_actual AS FechaPagoActual, coalesce(dias_entre_pagos, 0) AS DiasEntrePagos,
                   coalesce(dias_demora, 0) AS DiasDemoraVencimiento, orden_pago AS OrdenPago
            FROM ({build_sql(statement)}) ORDER BY PromedioDiasEntrePagos DESC, id_uf, orden_pago"""
    )
    columns = expected.columns
    assert written_rows == [
        {name: str(value) for name, value in zip(columns, row) if value is not None}
        for row in expected.fetchall()
    ]
    assert sum(row.pago_elements for row in summary.collect()) == len(written_rows)


def test_every_history_file_is_well_formed_with_more_tasks_than_units(
    spark, building, output
):
    reports.payment_history_xml(spark, building, output)
    assert (
        sum(len(root) for root in documents(spark, output, "payment_history_xml")) == 2
    )


def test_large_history_xml_is_gzipped_with_identical_content(
    spark, building, output, monkeypatch
):
    reports.payment_history_xml(spark, building, output)
    uncompressed = [file.read_bytes() for file in list_history_files(spark, output)]
    monkeypatch.setattr(payment_history, "MOST_PAYMENTS_UNCOMPRESSED", 3)
    reports.payment_history_xml(spark, building, output)
    files = list_history_files(spark, output)
    assert files and all(file.name.endswith(".xml.gz") for file in files)
    assert [gzip.decompress(file.read_bytes()) for file in files] == uncompressed


def test_history_xml_escapes_special_characters(spark, building, output):
    reports.payment_history_xml(spark, building, output)
    unit = documents(spark, output, "payment_history_xml")[0][0]
    assert unit.get("Nombre") == ' Ñ"a"  O\'&<\t\N{REPLACEMENT CHARACTER}'
    assert unit.get("Consorcio") == "Sol & <Mar>"


def test_empty_input_writes_empty_xml_and_logs_warning(spark, tables, output, caplog):
    with caplog.at_level(logging.WARNING):
        totals = reports.run_all_reports(spark, tables(), output)
    assert collect_sorted_tuples(totals, "row_count", "control_total") == [(0, 0)] * 8
    for dataset in ("top_debtors_xml", "payment_history_xml"):
        assert [len(root) for root in documents(spark, output, dataset)] == [0]
    assert "No rows for AnalisisIntervalosPagos" in caplog.text


def test_run_all_reports_compresses_large_history_and_counts_all_rows(
    spark, building, output, monkeypatch
):
    monkeypatch.setattr(payment_history, "MOST_PAYMENTS_UNCOMPRESSED", 3)
    totals = reports.run_all_reports(spark, building, output)
    assert_matches_sql(totals, "run_all_reports", building)
    xml_docs = [
        gzip.decompress(file.read_bytes()) for file in list_history_files(spark, output)
    ]
    row_count = sum(
        len(ElementTree.fromstring(doc).findall(".//Pago")) for doc in xml_docs
    )
    assert (
        row_count
        == dict(collect_sorted_tuples(totals, "report", "row_count"))[
            "payment_history_xml"
        ]
        == 4
    )


def test_run_all_reports_resumes_and_overwrites_on_rerun(
    spark, building, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        StepFailed, match="payment_history_xml"
    ):
        patch.setattr(all_reports, "publish_history_xml", lambda *_: 1 / 0)
        reports.run_all_reports(spark, building, output)
    for run_count in (1, 2):
        totals = reports.run_all_reports(spark, building, output)
        assert_matches_sql(totals, "run_all_reports", building)
        labels = Store(spark, output).labels
        assert [labels.count(report) for report in all_reports.CONTROL_TOTAL_SPECS] == [
            run_count
        ] * 8


def test_run_all_reports_cleans_up_shuffle_files_before_writing_history(
    spark, building, output, monkeypatch
):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            file for path in local_dirs for file in Path(path).glob("*/shuffle_*.data")
        }

    def spy_publish_history(
        payment_intervals, store, original=all_reports.publish_history_xml
    ):
        deadline = time.monotonic() + 5
        while list_shuffle_files() - initial_files and time.monotonic() < deadline:
            time.sleep(0.05)
        snapshots.append(
            (
                list_shuffle_files() - initial_files,
                set(all_reports.CONTROL_TOTAL_SPECS) - set(store.labels),
            )
        )
        return original(payment_intervals, store)

    initial_files = list_shuffle_files()
    snapshots = []
    monkeypatch.setattr(all_reports, "publish_history_xml", spy_publish_history)
    totals = reports.run_all_reports(spark, building, output)
    assert_matches_sql(totals, "run_all_reports", building)
    assert snapshots == [(set(), {"payment_history_xml"})]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled", None)
        is None
    )
