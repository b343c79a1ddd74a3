"""Import extraordinary charges from JSON files with one record per installment.

An installment requires its month's statement, so the monthly charges are loaded first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, trim, when

from prorrata.accounts.billed import (
    BUILDING_MONTH,
    is_extraordinary_charge,
    get_statement_months,
)
from prorrata.functions.text import first_matching_label, to_natural, trim_to_null
from prorrata.imports.charge_records import (
    RECORD_ORDER,
    json_amount,
    parse_charge_records,
    resolve_record_consortia,
    get_quarantined_records,
)
from prorrata.operators.joins import lookup_join
from prorrata.operators.merge import fill_missing_ids
from prorrata.operators.ranking import top_k
from prorrata.sources.books import Books, Warehouse
from prorrata.sources.json_arrays import read_elements
from prorrata.sources.schemas import EXTRAORDINARY
from prorrata.sources.scratch import materialize, temporary_tables

AMOUNT_KEY = "Importe"
# Maps each JSON key of an installment record to its target column and parser.
FIELDS = {
    "Cuota actual": ("cuota_actual", to_natural),
    "Total cuotas": ("total_cuotas", to_natural),
    AMOUNT_KEY: ("importe", json_amount),
    "Detalle": ("concepto", trim_to_null),
}

INSTALLMENT_KEY_COLUMNS = ["id_expensa", "cuota_actual", "concepto"]
NO_STATEMENT = "NO_STATEMENT"
QUARANTINE_TABLE = "extraordinary_charges_quarantine"
# Records have no year field, so a retry needs the year passed to the original import.
QUARANTINE_YEAR = "year of the quarantined installments"


def validate_installments(elements: DataFrame, books: Books, year: int) -> DataFrame:
    """Parse each record, look up its statement, and set `reason` if it cannot be loaded."""
    text_keys = (key for key in FIELDS if key != AMOUNT_KEY)
    parsed = parse_charge_records(elements, year, [AMOUNT_KEY], text_keys)
    records = resolve_record_consortia(parsed, books).withColumns(
        {column: parser(col("record")[key]) for key, (column, parser) in FIELDS.items()}
    )
    installment_in_range = col("cuota_actual").between(1, col("total_cuotas"))
    rejection_rules = {
        "BAD_AMOUNT": col("importe").isNull(),
        "NO_DESCRIPTION": col("concepto").isNull(),
        "BAD_INSTALLMENT": ~installment_in_range.eqNullSafe(True),
        NO_STATEMENT: col("id_expensa").isNull(),
    }
    statements = get_statement_months(books).select(*BUILDING_MONTH, "id_expensa")
    return lookup_join(records.drop("record"), statements, BUILDING_MONTH).withColumn(
        "reason", coalesce("reason", first_matching_label(rejection_rules))
    )


@temporary_tables()
def import_extraordinary_charges(
    files: DataFrame, warehouse: Warehouse, year: int
) -> DataFrame:
    """Append new installments to `gasto` and return every record's status."""
    records = materialize(
        validate_installments(read_elements(files), warehouse.books, year)
    )
    new_records, new_charges = _get_new_installments(records, warehouse.books)
    warehouse.store.note_with("import_extraordinary_charges", QUARANTINE_YEAR, year)
    warehouse.publish(
        "import_extraordinary_charges",
        replace={
            "extraordinary_charges_log": _build_status_log(records, new_records),
            QUARANTINE_TABLE: get_quarantined_records(records),
        },
        append={"gasto": new_charges},
    )
    return warehouse.store.read("extraordinary_charges_log")


@temporary_tables()
def retry_extraordinary_charges(warehouse: Warehouse) -> DataFrame:
    """Reprocess quarantined records and return their `first_status` and new `status`.

    Records that are now valid are loaded. Corrupt files stay quarantined, as do records that
    fail again, with an updated reason.
    """
    year = warehouse.store.note(QUARANTINE_YEAR)
    quarantined = warehouse.store.read(QUARANTINE_TABLE).withColumnRenamed(
        "reason", "first_reason"
    )
    records = materialize(validate_installments(quarantined, warehouse.books, year))
    new_records, new_charges = _get_new_installments(records, warehouse.books)
    first_status = when(col("first_reason") == NO_STATEMENT, NO_STATEMENT).otherwise(
        "INVALID"
    )
    log = _build_status_log(records, new_records, first_status.alias("first_status"))
    warehouse.publish(
        "retry_extraordinary_charges",
        replace={
            "extraordinary_charges_retry_log": log,
            QUARANTINE_TABLE: get_quarantined_records(records),
        },
        append={"gasto": new_charges},
    )
    return warehouse.store.read("extraordinary_charges_retry_log")


def _get_new_installments(
    records: DataFrame, books: Books
) -> tuple[DataFrame, DataFrame]:
    """Return the first valid record of each new installment, and the corresponding `gasto` rows."""
    existing = books.charges.where(is_extraordinary_charge()).withColumn(
        "concepto", trim("concepto")
    )
    deduplicated = top_k(
        records.where(isnull("reason")), 1, RECORD_ORDER, per=INSTALLMENT_KEY_COLUMNS
    )
    new_records = deduplicated.join(existing, INSTALLMENT_KEY_COLUMNS, "left_anti")
    charges = new_records.withColumns(
        {"id": lit(None), "id_tipo_gasto": lit(EXTRAORDINARY)}
    )
    new_charges = fill_missing_ids(
        charges, "id", RECORD_ORDER, books.charges.select("id")
    )
    return new_records, new_charges.select(books.charges.columns)


def _build_status_log(
    records: DataFrame, loaded: DataFrame, *extra_columns: Column
) -> DataFrame:
    status_rules = {
        "INVALID": col("reason") != NO_STATEMENT,
        NO_STATEMENT: col("reason") == NO_STATEMENT,
        "LOADED": col("loaded"),
    }
    value_columns = ("id_expensa", "importe", "cuota_actual", "total_cuotas")
    return (
        records.where(col("record_no").isNotNull())
        .join(
            loaded.select(*RECORD_ORDER, lit(True).alias("loaded")),
            [*RECORD_ORDER],
            "left",
        )
        .withColumn("status", first_matching_label(status_rules, default="REPEATED"))
        .withColumns(
            {
                name: when(col("status") != "INVALID", col(name))
                for name in value_columns
            }
        )
        .select(*RECORD_ORDER, "status", *value_columns, *extra_columns)
    )
