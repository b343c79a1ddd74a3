"""Retry holder lines and installments that arrived before the records they reference."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from prorrata.imports.extraordinary_charges import (
    QUARANTINE_TABLE,
    retry_extraordinary_charges,
)
from prorrata.imports.full_load import LoadPlan
from prorrata.imports.holders import LINKED, retry_unit_holders
from prorrata.sources.books import Warehouse
from prorrata.sources.runs import ResumableRun
from prorrata.sources.scratch import empty_table

# Import order when holders and extraordinary charges arrive before master data and monthly charges.
ARRIVAL_ORDER = (
    "import_unit_holders",
    "import_extraordinary_charges",
    "import_people",
    "import_consortia",
    "import_units",
    "import_monthly_charges",
)
OUTCOME_SCHEMA = (
    "kind string, source_id bigint, record_no int, first_status string, final_status string, "
    "dni bigint, importe decimal(18,2)"
)


def retry_rejected(
    warehouse: Warehouse, load_plan: LoadPlan | None = None
) -> DataFrame:
    """Retry records quarantined by the last holder and installment imports and return the outcomes.

    If `load_plan` is given, its files are imported first. Otherwise no files are read.
    """
    store = warehouse.store
    run = ResumableRun(
        store, "retry_rejected_records", load_plan and load_plan.identity()
    )
    if load_plan:
        load_plan.perform(run)
    outcomes_df = empty_table(store.spark, OUTCOME_SCHEMA)
    status = col("status")
    if "holders_quarantine" in store:
        run.step("retry_unit_holders", partial(retry_unit_holders, warehouse))
        linked_dni = when(status == LINKED, col("dni"))
        columns = (
            lit("vinculos"),
            "id_linea",
            lit(1),
            "first_status",
            status,
            linked_dni,
        )
        outcomes_df = outcomes_df.union(
            store.read("holders_retry_log").select(*columns, lit(None))
        )
    if QUARANTINE_TABLE in store:
        run.step(
            "retry_extraordinary_charges",
            partial(retry_extraordinary_charges, warehouse),
        )
        loaded_amount = when(status == "LOADED", col("importe"))
        columns = (
            lit("extraordinarios"),
            "id_archivo",
            "record_no",
            "first_status",
            status,
        )
        log_df = store.read("extraordinary_charges_retry_log")
        outcomes_df = outcomes_df.union(
            log_df.select(*columns, lit(None), loaded_amount)
        )
    return run.finish(outcomes_df)
