"""Import bank payment files. The bank may resend a payment as a duplicate or a correction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from prorrata.functions.calendar import parse_date
from prorrata.functions.money import parse_bank_amount
from prorrata.functions.text import first_matching_label, to_natural
from prorrata.imports.references import get_unique_units_by_bank_key
from prorrata.operators.joins import lookup_join, build_range_filter
from prorrata.operators.layout import with_columns_once
from prorrata.operators.merge import get_latest_records
from prorrata.sources.books import Books, Warehouse
from prorrata.sources.delimited import (
    PAYMENT_LAYOUT,
    FileLayout,
    select_quarantined_lines,
)
from prorrata.sources.scratch import materialize, temporary_tables

ARRIVAL_ORDER = ("recibido", "id_linea")


def validate_payment_lines(
    lines: DataFrame, layout: FileLayout = PAYMENT_LAYOUT
) -> DataFrame:
    """Parse data lines into `id`, `fecha`, `bank_key` and `importe`, setting `reason` if invalid."""
    parsed = with_columns_once(
        layout.parse(lines),
        id=to_natural("id", max_digits=18),
        fecha=parse_date("fecha"),
        importe=parse_bank_amount("importe"),
    )
    rejection_rules = {
        "MALFORMED": ~col("well_formed"),
        "BAD_ID": col("id").isNull(),
        "BAD_DATE": col("fecha").isNull(),
        "BAD_AMOUNT": col("importe").isNull(),
    }
    return parsed.withColumn("reason", first_matching_label(rejection_rules))


def filter_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the payment and arrival-order columns of the lines that passed validation."""
    valid_lines = validated.where(col("reason").isNull())
    return valid_lines.select("id", *ARRIVAL_ORDER, "fecha", "importe", "bank_key")


def get_latest_bank_payments(validated: DataFrame) -> DataFrame:
    """Return the latest valid record for each payment id."""
    return get_latest_records(filter_valid_lines(validated), ["id"], ARRIVAL_ORDER)


def find_unbooked_payments(validated: DataFrame, books: Books) -> DataFrame:
    """Return the rows of `get_latest_bank_payments` whose id is not in `books.payments`."""
    existing_payments = books.payments.where(build_range_filter(validated, "id"))
    return get_latest_bank_payments(validated).join(
        existing_payments, "id", "left_anti"
    )


@temporary_tables()
def import_bank_payments(
    lines: DataFrame, warehouse: Warehouse, layout: FileLayout = PAYMENT_LAYOUT
) -> DataFrame:
    """Append new payments to `pago` and return them.

    A payment whose bank key does not match exactly one unit is loaded without a unit.
    """
    books = warehouse.books
    validated = materialize(validate_payment_lines(lines, layout))
    resolved = lookup_join(
        find_unbooked_payments(validated, books),
        get_unique_units_by_bank_key(books),
        "bank_key",
    )
    new_payments = materialize(resolved.select(*books.payments.columns))
    warehouse.publish(
        "import_bank_payments",
        replace={
            "payments_log": new_payments.drop("recibido"),
            "payments_quarantine": select_quarantined_lines(validated),
        },
        append={"pago": new_payments},
    )
    return warehouse.store.read("payments_log")
