"""Import monthly JSON files: one record per building and month, with an amount per category."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    create_map,
    date_format,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    to_json,
    transform,
)

from prorrata.accounts.billed import (
    BUILDING_MONTH,
    is_ordinary_charge,
    get_statement_months,
)
from prorrata.functions.calendar import date_in_month, year_and_month
from prorrata.functions.money import round_to_cents, round_to_cents_or_zero
from prorrata.imports.charge_records import (
    RECORD_ORDER,
    json_amount,
    parse_charge_records,
    resolve_record_consortia,
    get_quarantined_records,
)
from prorrata.operators.merge import fill_missing_ids, get_latest_records
from prorrata.sources.books import Books, Warehouse
from prorrata.sources.json_arrays import read_elements
from prorrata.sources.schemas import CATEGORIES, ORDINARY
from prorrata.sources.scratch import materialize, temporary_tables
from prorrata.sources.store import PartialOverwrite

# Default first and second due days of the month for statements created by the import.
DUE_DAYS = (10, 20)


def read_monthly_records(files: DataFrame, year: int) -> DataFrame:
    """Read records with arrays of raw `texts` and parsed `amounts`, both in `CATEGORIES` order."""
    values = array(*(col("record")[key] for key in CATEGORIES))
    amount_columns = {
        "texts": values.cast("array<string>"),
        "amounts": transform(values, json_amount),
    }
    records = parse_charge_records(read_elements(files), year, CATEGORIES)
    return records.withColumns(amount_columns).drop("record")


def winning_records(records: DataFrame) -> DataFrame:
    """Return the latest valid record per building and month; it fully replaces earlier ones."""
    valid_records = records.where(isnull("reason")).select(
        *BUILDING_MONTH, *RECORD_ORDER, "amounts"
    )
    return get_latest_records(valid_records, BUILDING_MONTH, RECORD_ORDER)


def record_total() -> Column:
    """Sum a record's `amounts`, treating nulls as zero."""
    return aggregate(
        "amounts",
        round_to_cents(lit(0)),
        lambda acc, x: round_to_cents(acc + round_to_cents_or_zero(x)),
    )


def build_monthly_quarantine(records: DataFrame) -> DataFrame:
    """Return a row per corrupt file, rejected record, and unparseable amount in a valid record."""
    entries = arrays_zip(lit([*CATEGORIES]).alias("concepto"), "texts", "amounts")
    invalid_amounts = (
        records.where(col("reason").isNull())
        .select(*RECORD_ORDER, inline(entries).alias("concepto", "text", "amount"))
        .where(col("text").isNotNull() & col("amount").isNull())
        .withColumn("json", to_json(create_map("concepto", "text")))
        .withColumn("reason", lit("BAD_AMOUNT"))
    )
    return get_quarantined_records(records).unionByName(
        get_quarantined_records(invalid_amounts)
    )


@temporary_tables()
def import_monthly_charges(
    files: DataFrame,
    warehouse: Warehouse,
    year: int,
    due_days: tuple[int, int] = DUE_DAYS,
) -> DataFrame:
    """Replace the ordinary charges of each building and month in the input.

    Missing statements are created and extraordinary charges are preserved. `gasto` is partitioned
    by month, and only the affected partitions are overwritten. Returns one log row per new charge.
    """
    books = warehouse.books
    records = materialize(
        resolve_record_consortia(read_monthly_records(files, year), books)
    )
    latest_records = materialize(_with_statement_ids(winning_records(records), books))

    by_category = explode(map_from_arrays(lit([*CATEGORIES]), "amounts"))
    incoming = latest_records.select(
        "*", by_category.alias("concepto", "importe")
    ).dropna(subset="importe")
    new_statements = latest_records.where("new_statement").select(
        col("id_expensa").alias("id"),
        "id_consorcio",
        *year_and_month(),
        date_in_month("month", due_days[0]).alias("primer_fecha_vto"),
        date_in_month("month", due_days[1]).alias("segunda_fecha_vto"),
    )
    log = incoming.select(
        "id_consorcio", *year_and_month(), "concepto", "importe", "new_statement"
    )
    warehouse.publish(
        "import_monthly_charges",
        replace={
            "monthly_charges_log": log,
            "monthly_charges_quarantine": build_monthly_quarantine(records),
        },
        append={"expensa": new_statements},
        rewrite={
            "gasto": _replace_ordinary_charges(warehouse, latest_records, incoming)
        },
    )
    return warehouse.store.read("monthly_charges_log")


def _with_statement_ids(latest_records: DataFrame, books: Books) -> DataFrame:
    existing_statements = get_statement_months(books).select(
        *BUILDING_MONTH, "id_expensa"
    )
    joined = latest_records.join(existing_statements, BUILDING_MONTH, "left")
    flagged = joined.withColumn("new_statement", isnull("id_expensa"))
    used_ids = (df.select("id_expensa") for df in (books.statements, books.charges))
    return fill_missing_ids(flagged, "id_expensa", BUILDING_MONTH, *used_ids)


def _replace_ordinary_charges(
    warehouse: Warehouse, months: DataFrame, incoming: DataFrame
) -> PartialOverwrite:
    """Build the `gasto` partition overwrite, reusing replaced charges' ids so reruns are idempotent."""
    books = warehouse.books
    keys = ["id_expensa", "concepto"]
    period = date_format(date_in_month("month"), "yyyy-MM")
    # The input covers a single year, so this collects at most twelve rows.
    periods = [row[0] for row in months.select(period).distinct().collect()]
    partitions = warehouse.part_of("gasto", "period", periods)

    affected_months = months.select(*BUILDING_MONTH, lit(True).alias("named"))
    statements = books.statements.join(affected_months, BUILDING_MONTH, "left")
    existing = partitions.rows.join(statements, "id_expensa", "left")
    should_replace = is_ordinary_charge() & isnotnull("named")
    old_ids = existing.where(should_replace).groupBy(*keys).agg(F.min("id").alias("id"))
    charges = incoming.select(
        *keys, "month", "importe", lit(ORDINARY).alias("id_tipo_gasto")
    )
    charges = fill_missing_ids(
        charges.join(old_ids, keys, "left"), "id", keys, books.charges.select("id")
    )
    merged = existing.where(~should_replace).unionByName(
        charges, allowMissingColumns=True
    )
    merged = merged.select(
        *partitions.rows.columns, coalesce(period, lit("none")).alias("period")
    )
    return replace(partitions, rows=merged.hint("rebalance", "period"))
