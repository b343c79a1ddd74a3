"""Example-based tests for the billing jobs and the output they write."""

import json
from decimal import Decimal
from pathlib import Path

from pyspark.sql.functions import broadcast, spark_partition_id

from prorrata import Store
from prorrata.accounts.billed import compute_unit_dues
from prorrata.plans import billing
from prorrata.sources.books import Books
from prorrata.sqlspec import build_sql
from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted_tuples

RECEIVED_DATE = "2025-12-31"


def test_remainder_cent_allocation_breaks_ties_by_lowest_id(spark, tables):
    data_dir = tables(
        unidad_funcional=[
            (n, 1, n, "PB", "A", share) for n, share in enumerate([0, 20, 20, 20])
        ],
        expensa=[(1, 1, 2025, 1), (2, 1, 2025, 1)],
        gasto=[
            (1, 1, 0, "-1.01"),
            *[(n, 2, 0, "9999999999999999.99") for n in range(2, 32)],
        ],
    )
    assert collect_sorted_tuples(
        billing.statement_allocation_to_cents(spark, data_dir)
    ) == [
        (1, 1, Decimal("-0.34"), True),
        (1, 2, Decimal("-0.34"), True),
        (1, 3, Decimal("-0.33"), False),
        *[
            (2, unit_id, Decimal("99999999999999999.90"), False)
            for unit_id in (1, 2, 3)
        ],
    ]


def test_payments_settle_the_oldest_dues_first(spark, tables):
    data_dir = tables(
        unidad_funcional=[(1, 1, 1, "PB", "A", 100)],
        expensa=[(month, 1, 2025, month) for month in (1, 2, 3)],
        gasto=[(month, month, 0, 100) for month in (1, 2, 3)],
        pago=[
            (n, 1, "2025-01-05", amount, RECEIVED_DATE)
            for n, amount in enumerate([150, -9, 50, 500])
        ],
    )
    assert collect_sorted_tuples(
        billing.payment_application(spark, data_dir).drop("anio", "id_uf")
    ) == [
        (0, 1, 100, True),
        (0, 2, 50, False),
        (2, 2, 50, True),
        (3, 3, 100, True),
    ]


def test_financial_state_filters_by_unit(spark, awkward_dir):
    state_df = billing.financial_state(spark, awkward_dir, unit=3)
    assert (
        assert_matches_sql(
            state_df, "financial_state", awkward_dir, unidad_funcional="id = 3"
        )
        == 1
    )


def test_reissuing_overwrites_only_target_month_or_building(spark, tables, output):
    def write_input_tables(amount):
        statements = [(1, 1, 2025, 4), (2, 1, 2025, 5), (3, 2, 2025, 5)]
        return tables(
            unidad_funcional=[(n, n, 1, "PB", "A", 100) for n in (1, 2)],
            expensa=statements,
            gasto=[(row[0], row[0], 0, amount) for row in statements],
        )

    def read_statements(month):
        return collect_sorted_tuples(
            Store(spark, output).read(f"statements/2025-{month}"), "id_uf", "monto_uf"
        )

    billing.monthly_statement(spark, write_input_tables(10), output, month=4)
    billing.monthly_statement(
        spark, write_input_tables(10), output, month=5, consortium=1
    )
    billing.monthly_statement(spark, write_input_tables(20), output, month=5)
    reissued_df = billing.monthly_statement(
        spark, write_input_tables(30), output, month=5, consortium=2
    )
    assert collect_sorted_tuples(reissued_df, "id_uf", "monto_uf") == [(2, 30)]
    assert (read_statements("04"), read_statements("05")) == (
        [(1, 10)],
        [(1, 20), (2, 30)],
    )


def test_notices_list_charges_and_only_the_recipients_units(spark, awkward_dir, output):
    connection = connect_duckdb(awkward_dir)
    expected = connection.sql(
        f"""SELECT id_consorcio, dni, email, count(*), sum(due), first_due,
                   list((id_uf, due) ORDER BY id_uf),
                   (SELECT coalesce(list((concepto, id_tipo_gasto, importe) ORDER BY id), [])
                    FROM ({build_sql("placed_charges")}) c
                    WHERE c.id_consorcio = m.id_consorcio AND c.anio = 2025 AND c.mes = 5)
            FROM ({build_sql("unit_months")}) m JOIN persona ON dni = dni_persona
            WHERE anio = 2025 AND mes = 5 GROUP BY 1, 2, 3, 6 ORDER BY 1, 2"""
    ).fetchall()
    billing.statement_notices(spark, awkward_dir, output)
    notices = sorted(billing.statement_notices(spark, awkward_dir, output).collect())
    assert notices
    for row, (*summary, units, charges) in zip(notices, expected, strict=True):
        notice = json.loads(row.notice, parse_float=Decimal)
        assert [*row[:5], row.due_date, row.charge_lines] == [*summary, len(charges)]
        assert [(unit["id_uf"], unit["due"]) for unit in notice["units"]] == units
        actual_charges = [
            (x["concepto"], x["id_tipo_gasto"], x["importe"]) for x in notice["charges"]
        ]
        assert actual_charges == charges

    (notices_dir,) = Store(spark, output).paths("notices/2025-05")
    output_text = "".join(
        file.read_text("utf-8") for file in Path(notices_dir).glob("part-*")
    )
    assert sorted(output_text.splitlines()) == sorted(row.notice for row in notices)


def test_dues_for_each_unit_are_in_a_single_partition(spark, tables):
    data_dir = tables(
        unidad_funcional=[(1, 1, 1, "PB", "A", 60), (2, 1, 2, "1", "A", 40)],
        expensa=[(month, 1, 2025, month) for month in range(1, 13)],
    )
    books = Books.open(spark, data_dir)
    dues_df = compute_unit_dues(
        books.replacing(unidad_funcional=broadcast(books.table("unidad_funcional")))
    )
    unit_partitions = collect_sorted_tuples(
        dues_df.select("id_uf", spark_partition_id().alias("task"))
    )
    assert len(unit_partitions) == 24 and len(set(unit_partitions)) == 2
