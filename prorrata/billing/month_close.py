"""Month-end close: load pending data, then publish the statement and unit financial states."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lower, trim

from prorrata.accounts.billed import get_billed_months
from prorrata.billing.arrears import financial_state
from prorrata.billing.statements import monthly_statement
from prorrata.functions.money import total
from prorrata.imports.full_load import LoadPlan
from prorrata.sources.books import Warehouse
from prorrata.sources.runs import ResumableRun
from prorrata.sources.scratch import materialize, temporary_tables

STATE_AMOUNTS = ("opening_balance", "due", "paid", "late_fee", "closing_balance")
OPENING_SNAPSHOT = "month_end_close_opening"


def close_month(
    warehouse: Warehouse, load_plan: LoadPlan, year: int, month: int
) -> DataFrame:
    """Run or resume the month-end close and return each building's totals.

    Outputs are published only if the entire load succeeds. Other months' outputs are unchanged.
    """
    store = warehouse.store
    period = f"{year}-{month:02d}"
    existing_ids = warehouse.origin.consortia.select(
        col("id_consorcio").alias("stored_id")
    )
    run = ResumableRun(
        store,
        "month_end_close",
        (period, load_plan.identity()),
        {OPENING_SNAPSHOT: existing_ids},
    )
    load_plan.perform(run)
    run.step("issue_month", partial(_publish_month, warehouse, year, month, period))
    return run.finish(store.read(f"building_totals/{period}"))


@temporary_tables()
def _publish_month(warehouse: Warehouse, year: int, month: int, period: str) -> None:
    books, store = warehouse.books, warehouse.store
    statement = materialize(monthly_statement(books, year, month))
    states = materialize(financial_state(books, year, month))
    billed_counts = statement.groupBy("id_consorcio").agg(
        count("*").alias("billed_units")
    )
    charge_totals = get_billed_months(books.of_period(year, month)).select(
        "id_consorcio", "charged"
    )
    state_totals = (
        states.join(books.units, "id_uf")
        .groupBy("id_consorcio")
        .agg(
            count("*").alias("units"),
            *(total(name).alias(name) for name in STATE_AMOUNTS),
        )
    )
    metric_cols = ["units", "billed_units", "charged", *STATE_AMOUNTS]
    building_totals = (
        books.consortia.join(
            store.read(OPENING_SNAPSHOT), expr("id_consorcio = stored_id"), "left"
        )
        .join(state_totals, "id_consorcio", "left")
        .join(billed_counts, "id_consorcio", "left")
        .join(charge_totals, "id_consorcio", "left")
        .select("stored_id", lower(trim("nombre")).alias("name_key"), *metric_cols)
        .fillna(0, metric_cols)
    )
    outputs = {
        "statements": statement,
        "financial_states": states,
        "building_totals": building_totals,
    }
    store.publish(
        "issue_month", {f"{name}/{period}": df for name, df in outputs.items()}
    )
