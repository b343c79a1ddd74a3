"""Allocation of payments from multi-unit holders, which the import leaves unassigned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from prorrata.accounts.billed import get_billed_months
from prorrata.functions.calendar import month_of, year_and_month
from prorrata.functions.money import CENT, round_to_cents, total, unit_due
from prorrata.imports.bank_payments import (
    validate_payment_lines,
    find_unbooked_payments,
)
from prorrata.imports.references import get_units_with_bank_key
from prorrata.operators.joins import lookup_join
from prorrata.operators.merge import find_duplicate_keys
from prorrata.operators.ordered import group_sum, with_window_measures, row_number
from prorrata.sources.books import Books
from prorrata.sources.scratch import materialize

ACCOUNT_MONTH = ["bank_key", "month"]


def split_payments(lines: DataFrame, books: Books) -> DataFrame:
    """Allocate each multi-unit account's monthly unbooked payments to its units in whole cents.

    A unit's `weight` is its latest due as of that month. The split is equal if all weights are
    zero. Cents left after rounding down are distributed by the largest remainder method.
    """
    unit_weights = materialize(_compute_unit_weights(lines, books))
    weight_totals = unit_weights.groupBy(ACCOUNT_MONTH).agg(
        F.sum(_to_integer_cents(col("weight"))).alias("all_weights"),
        count("*").alias("units"),
    )
    is_equal_split = col("all_weights") == 0
    weight = when(is_equal_split, 1).otherwise(_to_integer_cents(col("weight")))
    total_weight = when(is_equal_split, col("units")).otherwise(col("all_weights"))
    numerator = _to_integer_cents(F.abs("account_total")) * weight
    remainder = numerator % total_weight
    ranked = with_window_measures(
        materialize(
            lookup_join(unit_weights, weight_totals, ACCOUNT_MONTH).withColumn(
                "claim", -remainder
            )
        ),
        ACCOUNT_MONTH,
        ["claim", "id_uf"],
        place=row_number(),
        all_lost=group_sum(remainder),
    )
    extra_cent = (col("place") * total_weight <= col("all_lost")).cast("int")
    abs_amount = ((numerator - remainder) / total_weight + extra_cent) * lit(CENT)
    amount = round_to_cents(
        when(col("account_total") < 0, -abs_amount).otherwise(abs_amount)
    ).alias("amount")
    return ranked.select(
        "id_uf", *year_and_month(), "payments", "account_total", "weight", amount
    )


def _compute_unit_weights(lines: DataFrame, books: Books) -> DataFrame:
    """Return units of multi-unit accounts with their `weight` and the account's monthly totals."""
    account_units = materialize(get_units_with_bank_key(books))
    account_totals = (
        find_unbooked_payments(materialize(validate_payment_lines(lines)), books)
        .groupBy("bank_key", month_of("fecha").alias("month"))
        .agg(count("*").alias("payments"), total("importe").alias("account_total"))
        .join(find_duplicate_keys(account_units, ["bank_key"]), "bank_key", "left_semi")
    )
    # A building has one entry per month, so its history is small enough to search as an array.
    history = sort_array(collect_list(struct("month", "charged")), asc=False).alias(
        "billed"
    )
    histories = get_billed_months(books).groupBy("id_consorcio").agg(history)
    latest_billed = get(
        F.filter("billed", lambda entry: entry["month"] <= col("month")), 0
    )
    weight = greatest(unit_due(latest_billed["charged"]), lit(0)).alias("weight")
    units = lookup_join(
        lookup_join(account_units, account_totals, "bank_key", "inner"),
        histories,
        "id_consorcio",
    )
    return units.select("id_uf", *account_totals.columns, weight)


def _to_integer_cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(28,0)")
