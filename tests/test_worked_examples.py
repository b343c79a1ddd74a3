"""Test each job against results calculated by hand from its rules. All test data is synthetic.

In expected tables, rows are separated by newlines or semicolons, and a dash represents null.
"""

import json
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from typing import NamedTuple

import pytest

from prorrata.plans.catalog import JOBS
from tests.tables import make_staged_lines, write_tables

KEY_OF_10, KEY_OF_20 = "1" * 22, "2" * 22
RECEIVED_DATE = "2025-12-31"

# Sol bills January, February and April. Unit 1 owes 600, 600 and 300; unit 2 owes 400, 400 and 200.
BASE_TABLES = {
    "consorcio": [(1, "Sol"), (2, "Mar"), (3, "Luna")],
    "persona": [
        (10, "Ana", "Paz", "a@x.test", "1", KEY_OF_10, 1),
        (20, "Eva", "Gil", "e@x.test", "2", KEY_OF_20, 1),
    ],
    "unidad_funcional": [
        (1, 1, 1, "PB", "A", 60, 10),
        (2, 1, 2, "1", "A", 40, 20),
        (3, 2, 1, "PB", "A", 100, 10),
    ],
    "expensa": [(m, 1, 2025, m, f"2025-0{m}-10", f"2025-0{m}-20") for m in (1, 2, 4)],
    "gasto": [
        (1, 1, 0, 800, "LIMPIEZA"),
        (2, 1, 1, 200, "Techo", 1, 4),
        (3, 2, 0, 1000, " limpieza"),
        (4, 4, 0, 300, "LIMPIEZA"),
        (5, 4, 1, 200, "Techo ", 4, 4),
    ],
    "pago": [
        (1, 1, "2025-01-05", 600, "2025-01-05"),
        (2, 1, "2025-02-15", 100, "2025-02-15"),
        (3, 1, "2025-02-25", 200, "2025-02-25"),
        (4, 1, "2025-03-03", 50, "2025-03-03"),
        (5, 2, "2025-04-10", 500, "2025-04-30"),
        (6, 3, "2025-02-01", 70, "2025-02-01"),
        (7, None, "2025-02-02", 400, "2025-02-02"),
        (8, 1, None, 10, "2025-05-01"),
    ],
    "cotizacion": [
        ("2025-02-07", 100),
        ("2025-02-07", 90),
        ("2025-02-14", 125),
        ("2025-02-20", 0),
        ("2025-02-24", 200),
    ],
}


class Example(NamedTuple):
    """A job's expected output for the selected `columns`, with `tables` overriding `BASE_TABLES`."""

    expected: str
    parameters: dict = {}
    tables: dict = {}
    columns: str = "*"


def payments(*entries):
    """Build January payment rows for unit 1 from (day, amount) pairs, with IDs starting at 1."""
    return [
        (n, 1, f"2025-01-{day:02d}", x, RECEIVED_DATE)
        for n, (day, x) in enumerate(entries, 1)
    ]


def make_cleaning_statements(*amounts):
    """Build Sol's monthly statements and cleaning charges from January; None omits the charge."""
    monthly_amounts = list(enumerate(amounts, 1))
    return {
        "expensa": [(month, 1, 2025, month) for month, _ in monthly_amounts],
        "gasto": [
            (month, month, 0, x, "LIMPIEZA")
            for month, x in monthly_amounts
            if x is not None
        ],
    }


def make_monthly_charge_file(**amounts):
    record = {"Nombre del consorcio": "Sol", "Mes": "enero", **amounts}
    return {"archivo_gastos": [(1, "servicios", json.dumps([record]))]}


HOUSEHOLD = [
    (10, "Ana", "Paz", "A@x.test ", "11-22"),
    (11, "Anna", "PAZ", "a@x.test", None),
    (12, "Leo", "Paz", None, "(11) 22"),
    (20, "Ana", "Paz", "other@x.test", ""),
]

EXAMPLES = {
    "arrears_by_unit_month": Example(
        """1 2025 1 600 600 0 0;  1 2025 2 600 300 21 321;  1 2025 4 300 0 15 315
           2 2025 1 400 0 20 420; 2 2025 2 400 0 20 420;    2 2025 4 200 500 0 -300"""
    ),
    "compound_arrears": Example(
        """1 1 0 0;   1 2 0 300;  1 3 15 265; 1 4 13.25 578.25
           2 1 0 400; 2 2 20 820; 2 3 41 861; 2 4 43.05 604.05
           3 1 0 0;   3 2 0 -70;  3 3 0 -70;  3 4 0 -70""",
        {"first_month": date(2025, 1, 1), "last_month": date(2025, 4, 1)},
        columns="id_uf mes interest closing_balance",
    ),
    "debt_aging": Example(
        "1 300 250 0 0 0 550 2025-02-01; 2 200 300 0 0 0 500 2025-02-01", {"month": 4}
    ),
    "unit_ledger": Example(
        """1 1 2025-01-01 DUE - 600 600; 1 2 2025-01-05 PAYMENT 1 -600 0
           1 3 2025-02-01 DUE - 600 600; 1 4 2025-02-15 PAYMENT 2 -100 500
           1 5 2025-02-25 PAYMENT 3 -200 300; 1 6 2025-03-03 PAYMENT 4 -50 250
           1 7 2025-04-01 DUE - 300 550""",
        {"unit": 1},
    ),
    "financial_state": Example(
        "1 0 600 300 21 321; 2 400 400 0 20 820; 3 0 0 70 0 -70", {"month": 2}
    ),
    "statement_totals": Example(
        "1 800 0 200 2 1000; 2 1000 0 0 1 1000; 4 300 0 200 2 500",
        columns="id_expensa limpieza other_ordinary extraordinary charges total",
    ),
    "rebilling_adjustments": Example(
        "1 2025 1 10 600 420 -180; 2 2025 1 20 400 280 -120",
        tables=make_monthly_charge_file(SEGUROS="500,00"),
    ),
    "holder_handovers": Example(
        "1 1 1 10 20 540 2025-03-03",
        tables={
            "archivo_vinculos": make_staged_lines(
                f"{KEY_OF_20}|Sol|{n}||" for n in (1, 2, 9)
            )
        },
    ),
    "multi_unit_payment_split": Example(
        """1 2024 12 1 -0.03 0 -0.02; 3 2024 12 1 -0.03 0 -0.01
           1 2025 3 2 100.01 600 100.01; 3 2025 3 2 100.01 0 0""",
        tables={
            "archivo_pagos": make_staged_lines(
                [
                    f"101,31/12/2024,{KEY_OF_10},-0.03",
                    f"102,01/03/2025,{KEY_OF_10},150.01",
                    f"103,02/03/2025,{KEY_OF_10},-50",
                    f"104,02/03/2025,{KEY_OF_20},7",
                    f"1,02/03/2025,{KEY_OF_10},7",
                ],
                RECEIVED_DATE,
            )
        },
    ),
    # Aggregating a unit's payments across all months hides the arrears in individual months.
    "top_debtors": Example(
        "1 1 4 0; 2 2 4 0; 3 2 1 -5", columns="puesto id_uf mes morosidad_calculada"
    ),
    "top_debtors_month_by_month": Example("""1 1 10 Ana Paz a@x.test 1 2025 2 300 21 321
           2 2 20 Eva Gil e@x.test 2 2025 1 400 20 420"""),
    "top_debtors_by_consortium": Example(
        "1 1 1 2 10 300 21 321; 1 2 2 2 20 400 20 420", {"month": 2}
    ),
    "top_months_by_consortium": Example(
        """1 MAYORES_GASTOS 1 1 1000 2;  1 MAYORES_GASTOS 2 2 1000 1;  1 MAYORES_GASTOS 3 4 500 2
           1 MAYORES_INGRESOS 1 1 600 1; 1 MAYORES_INGRESOS 2 4 500 1
           1 MAYORES_INGRESOS 3 2 300 2""",
        {"year": 2025},
    ),
    "unpaid_streaks": Example("2 2025-01-01 2025-02-01 2 800 False"),
    "holder_exposure": Example("10 2 2 470 540 1 0.5192; 20 1 1 500 500 2 1"),
    "shortfall_exposure_hops": Example("1 0 1; 2 1 1; 3 - -"),
    "collection_punctuality": Example(
        "1 2025 1 2 1 600 0 0 0 -5; 1 2025 2 2 1 0 100 200 0 11.6667; 1 2025 4 2 1 500 0 0 0 0"
    ),
    "payment_state_transitions": Example(
        "2025 2 FULL PARTIAL 1 600 1; 2025 2 NONE NONE 1 400 1"
    ),
    "payment_interval_stats": Example(
        "1 4 2025-03-03 6 41 19 10; 2 1 2025-04-10 - - - -; 3 1 2025-02-01 - - - -"
    ),
    "weekly_cash_by_consortium": Example(
        """1 2025 2 1 600 1000 -400 -400; 1 2025 7 1 100 1000 -900 -1300; 1 2025 9 1 200 0 200 -1100
           1 2025 10 1 50 0 50 -1050; 1 2025 15 1 500 500 0 -1050; 2 2025 5 1 70 0 70 70"""
    ),
    "collection_by_type_prorated": Example(
        """1 2025 1 600 480 120 0; 1 2025 2 300 300 0 0; 1 2025 3 50 0 0 50
           1 2025 4 500 300 200 0; 2 2025 2 70 0 0 70"""
    ),
    "consortium_cash_position": Example(
        """1 2025 2 -400 1000 300 -1100 0.45; 1 2025 3 -1100 0 50 -1050 0.475
           2 2025 2 0 0 70 70 -; 2 2025 3 70 0 0 70 -; 3 2025 2 0 0 0 0 -; 3 2025 3 0 0 0 0 -""",
        {"first_month": date(2025, 2, 1), "last_month": date(2025, 3, 1)},
    ),
    "payments_in_dollars": Example(
        "1 - -; 2 125 0.8; 3 200 1; 4 200 0.25; 5 200 2.5; 6 - -; 7 - -; 8 - -",
        columns="id rate importe_usd",
    ),
    "late_payment_dollar_loss": Example("1 2025 2 300 0 1.2"),
    "installment_plans": Example("2 1 Techo 4 4 2 0 0 400"),
    "charge_price_index": Example(
        "LIMPIEZA 2025 1 0 - 100; LIMPIEZA 2025 2 1 1.25 125; LIMPIEZA 2025 4 0 - 125"
    ),
    "charge_spikes": Example(
        "1 LIMPIEZA 2025 6 300 110 4 2.7273",
        tables=make_cleaning_statements(100, 900, 110, None, 275, 300),
    ),
    "expense_rollup": Example(
        """CONSORTIUM_YEAR_CATEGORY 1 2025 EXTRAORDINARIO 2 1 400
           CONSORTIUM_YEAR_CATEGORY 1 2025 LIMPIEZA 3 1 2100
           YEAR_CATEGORY - 2025 EXTRAORDINARIO 2 1 400; YEAR_CATEGORY - 2025 LIMPIEZA 3 1 2100
           CONSORTIUM_YEAR 1 2025 - 5 1 2500; YEAR - 2025 - 5 1 2500; TOTAL - - - 5 1 2500"""
    ),
    "peer_cost_ranking": Example(
        "1 LIMPIEZA SMALL 350 2 2 350; 2 LIMPIEZA SMALL 351 2 1 350",
        {"year": 2025},
        {
            "expensa": [*BASE_TABLES["expensa"], (9, 2, 2025, 1)],
            "gasto": [*BASE_TABLES["gasto"], (9, 9, 0, 351, "LIMPIEZA")],
        },
    ),
    "audit_sample": Example(
        "1 1 600 600 2; 3 1 200 900 1; 5 2 500 1450 1; 7 - 400 1920 1",
        {"interval": Decimal(400), "start": Decimal(100)},
    ),
    "coefficient_audit": Example(
        "1 2 1 90 2500 250; 2 0 0 0 0 0; 3 0 0 0 0 0",
        tables={"unidad_funcional": [(1, 1, 1, "PB", "A", 90), (2, 1, 2)]},
    ),
    "integrity_audit": Example(
        "PAYMENT_INCOMPLETE 8; PAYMENT_NO_STATEMENT 4; PAYMENT_NO_STATEMENT 6; PAYMENT_NO_UNIT 7"
    ),
    "statement_calendar_gaps": Example("1 2025-03-01 2025-03-01 1 1 50"),
    "bank_reconciliation": Example(
        """1 DATE_DIFFERS 0; 2 MATCHED 0; 3 AMOUNT_DIFFERS 1; 6 BOOK_ONLY -70; 7 BOOK_ONLY -400
           9 BANK_ONLY 5""",
        {"month": 2},
        {
            "archivo_pagos": make_staged_lines(
                [
                    "1,01/02/2025,,600",
                    "2,15/02/2025,,99",
                    "2,15/02/2025,,100",
                    "3,01/03/2025,,201",
                    "6,never,,70",
                    "9,28/02/2025,,5",
                    "10,01/03/2025,,5",
                ],
                RECEIVED_DATE,
            )
        },
        "id status difference",
    ),
    "duplicate_payments": Example(
        "2 1 3 1; 3 2 3 1; 6 4 0 4",
        tables={"pago": payments((1, 9), (4, 9), (7, 9), (11, 9), (11, 8), (11, 9))},
        columns="id previous_id days_apart original_id",
    ),
    "payment_reversals": Example(
        "1 - -; 4 3 1; 5 2 3; 6 - -; 7 8 0; 9 - -; 10 - -; 11 - -",
        tables={
            "pago": [
                *payments(
                    (1, -9), (2, 9), (3, 9), (4, -9), (5, -9), (6, -9), (7, -9), (7, 9)
                ),
                (9, 1, "2025-01-08", -8, RECEIVED_DATE),
                (10, None, "2025-01-09", -9, RECEIVED_DATE),
                (11, 1, None, -9, RECEIVED_DATE),
            ]
        },
        columns="id reversed_id days_later",
    ),
    "duplicate_charges": Example(
        "6 1 1 2025 1 limpieza 800",
        tables={
            "gasto": [
                *BASE_TABLES["gasto"],
                (6, 1, 0, 800, "limpieza"),
                (7, 2, 0, 800, "LIMPIEZA"),
            ]
        },
    ),
    "missing_charges": Example(
        "3 LIMPIEZA 1 2025 3 133.33; 4 LIMPIEZA 1 2025 4 166.67; 6 LIMPIEZA 1 2025 6 150",
        tables=make_cleaning_statements(None, 100, None, None, 200, None, 100, None),
    ),
    "file_structure_check": Example(
        "pagos f 5 1 1 1 4 1",
        tables={
            "archivo_pagos": make_staged_lines(
                [",,,", ",,,", "  ", "a,b", '"a,b",,,'], RECEIVED_DATE
            )
        },
    ),
    "charge_file_profile": Example(
        """LIMPIEZA COMMA True 1 1 1234.5; SEGUROS UNREADABLE True 1 1 -
           BANCARIOS MISSING True 1 1 -; Gas WHOLE False 1 1 1234""",
        tables=make_monthly_charge_file(
            LIMPIEZA="1,234,50", SEGUROS=12.25, BANCARIOS=None, Gas="$ 1.234"
        ),
    ),
    "unassigned_payment_matching": Example("7 1 0 2"),
    "consortium_name_suggestions": Example(
        "lunna 2 3 1 1; sal 1 1 1 1; mor 1 2 1 1; venus 1 - - 0",
        tables={
            "archivo_vinculos": make_staged_lines(
                f"|{name}|1||"
                for name in ("Lunna", "LUNNA ", "Sal", "Mor", "Venus", "sol")
            )
        },
    ),
    "rounded_bank_key_recovery": Example(
        f"2 1 10 {KEY_OF_10}; 3 0 - -",
        tables={
            "archivo_vinculos": make_staged_lines(
                f"{x * 15}0000000|Sol|1||" for x in "13"
            )
        },
        columns="id_linea candidates dni full_key",
    ),
    "similar_people": Example(
        "10 11 1 True False False", tables={"persona": HOUSEHOLD}
    ),
    "person_identity_groups": Example(
        "10 10 3 2; 11 10 3 2; 12 10 3 2; 20 20 1 1", tables={"persona": HOUSEHOLD}
    ),
    "people_history": Example(
        "10 1 - 2 a@x.test; 10 2 2 3 b@x.test; 10 3 3 - a@x.test; 20 1 - - e@x.test",
        tables={
            "archivo_personas": [
                (n, "f", 2, n, f"Other;Name;10;{x}@x.test;1;{KEY_OF_10};0")
                for n, x in enumerate("aba", 1)
            ]
        },
        columns="dni version_no from_entrega to_entrega email",
    ),
    "stream_weekly_collection": Example(
        """1 2025 2 1 600 0 0; 1 2025 7 1 100 0 0; 1 2025 9 1 200 0 0; 1 2025 10 1 50 0 0
           1 2025 15 1 500 1 500; 2 2025 5 1 70 0 0"""
    ),
    "stream_unit_balances": Example(
        "1 1500 960 540 5 2025-03-03; 2 1000 500 500 1 2025-04-10; 3 0 70 -70 1 2025-02-01"
    ),
    "stream_overdue_notices": Example(
        """1 2025 2 2025-02-23 600 100 500; 1 2025 4 2025-04-23 300 0 300
           2 2025 1 2025-01-23 400 0 400; 2 2025 2 2025-02-23 400 0 400
           2 2025 4 2025-04-23 200 0 200"""
    ),
    "stream_repeated_payment_alerts": Example(
        "2 3 2 31; 1 3 3 151",
        tables={
            "pago": [
                (n, 1, "2025-01-01", 9, f"2025-0{m}-01") for n, m in enumerate("621", 1)
            ]
        },
        columns="id original_id copy_no days_later",
    ),
}


def format_value(value) -> str:
    if isinstance(value, (Decimal, float)):
        return f"{value:.4f}".rstrip("0").rstrip(".")
    return "-" if value is None else str(value)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected example. Jobs run concurrently because they mostly wait."""
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[list[str]]:
        example = EXAMPLES[name]
        data_dir = write_tables(root / name, **(BASE_TABLES | example.tables))
        result_df = JOBS[name](spark, data_dir, **example.parameters).select(
            example.columns.split()
        )
        return [[format_value(value) for value in row] for row in result_df.collect()]

    names = [
        x.callspec.params["name"]
        for x in request.session.items
        if x.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_example, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    expected = [row.split() for row in re.split("[;\n]", EXAMPLES[name].expected)]
    assert sorted(results[name].result()) == sorted(expected)
