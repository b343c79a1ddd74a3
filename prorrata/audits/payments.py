"""Payment audits: sampling, bank reconciliation, and duplicate and reversal detection."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    equal_null,
    isnull,
    lag,
    last,
    last_day,
    lit,
    signum,
    struct,
    when,
)

from prorrata.functions.calendar import month_index, month_start
from prorrata.functions.money import (
    CENT,
    round_to_cents,
    round_to_cents_or_zero,
    integer_divide_amount,
)
from prorrata.functions.text import first_matching_label
from prorrata.imports.bank_payments import (
    get_latest_bank_payments,
    validate_payment_lines,
)
from prorrata.operators.joins import lookup_join, build_range_filter
from prorrata.operators.ordered import max_before, with_window_measures, running_sum
from prorrata.sources.books import Books
from prorrata.sources.scratch import materialize


def monetary_sample(books: Books, interval: Decimal, start: Decimal) -> DataFrame:
    """Select positive payments by systematic monetary unit sampling.

    Sampling points fall every `interval` from `start` along the running total, ordered by id.
    """
    if interval <= 0 or interval % CENT:
        raise ValueError(
            "the sampling interval must be a positive amount in whole cents"
        )

    def count_sample_points(amount: Column) -> Column:
        offset = amount - lit(start)
        return when(offset >= 0, integer_divide_amount(offset, interval) + 1).otherwise(
            0
        )

    payments = books.payments.where(col("importe") > 0).select("id", "id_uf", "importe")
    running_total = col("running_total")
    return (
        with_window_measures(payments, [], ["id"], running_total=running_sum("importe"))
        .withColumn("running_total", round_to_cents(running_total))
        .withColumn(
            "hits",
            count_sample_points(running_total)
            - count_sample_points(running_total - col("importe")),
        )
        .where(col("hits") > 0)
    )


def reconcile(lines: DataFrame, books: Books, year: int, month: int) -> DataFrame:
    """Reconcile bank lines with booked payments for ids dated in the month on either side."""
    first_day = lit(month_start(month_index(year, month)))

    def in_month(date_col: str) -> Column:
        return col(date_col).between(first_day, last_day(first_day))

    def prepare_join_side(payments: DataFrame, source: str) -> DataFrame:
        selected = payments.select("id", lit(True), "fecha", "importe")
        return selected.toDF("id", f"in_{source}", f"{source}_date", f"{source}_amount")

    bank_payments = materialize(
        get_latest_bank_payments(validate_payment_lines(lines)).select(
            "id", "fecha", "importe"
        )
    )
    booked_payments = books.payments.where(
        in_month("fecha") | build_range_filter(bank_payments, "id")
    )
    mismatch_rules = {
        "BANK_ONLY": isnull("in_book"),
        "BOOK_ONLY": isnull("in_bank"),
        "AMOUNT_DIFFERS": ~equal_null("bank_amount", "book_amount"),
        "DATE_DIFFERS": ~equal_null("bank_date", "book_date"),
    }
    return (
        prepare_join_side(bank_payments, "bank")
        .join(prepare_join_side(booked_payments, "book"), "id", "full")
        .where(in_month("bank_date") | in_month("book_date"))
        .select(
            "id",
            first_matching_label(mismatch_rules, default="MATCHED").alias("status"),
            "bank_date",
            "bank_amount",
            "book_date",
            "book_amount",
            round_to_cents(
                round_to_cents_or_zero("bank_amount")
                - round_to_cents_or_zero("book_amount")
            ).alias("difference"),
        )
    )


def duplicate_payments(books: Books, within_days: int = 3) -> DataFrame:
    """Find payments made at most `within_days` after another with the same unit and amount.

    `original_id` identifies the first payment in each chain of duplicates.
    """
    match_keys = ["id_uf", "importe"]
    payments = books.money_in().payments.dropna(subset="id_uf").drop("recibido")
    duplicates = materialize(
        with_window_measures(
            payments,
            match_keys,
            ["fecha", "id"],
            previous=max_before(struct("fecha", "id")),
        )
        .withColumn("days_apart", datediff("fecha", "previous.fecha"))
        .where(col("days_apart") <= within_days)
    )
    # Sessionize at day level to keep the window small. A day's duplicates extend the previous chain
    # if the gap is at most `within_days`; otherwise their earliest predecessor is the original.
    date_window = Window.partitionBy(*match_keys).orderBy("fecha")
    continues_chain = datediff("fecha", lag("fecha").over(date_window)) <= within_days
    original_id = last(
        when(continues_chain, None).otherwise(col("earliest.id")), ignorenulls=True
    )
    chains = (
        duplicates.groupBy(*match_keys, "fecha")
        .agg(F.min("previous").alias("earliest"))
        .select(
            *match_keys, "fecha", original_id.over(date_window).alias("original_id")
        )
    )
    return lookup_join(duplicates, chains, [*match_keys, "fecha"]).select(
        *payments.columns,
        col("previous.id").alias("previous_id"),
        "days_apart",
        "original_id",
    )


def reversals(books: Books) -> DataFrame:
    """Return every negative payment with the payment it reverses, if any.

    Matching is LIFO: a reversal matches the unit's latest earlier unreversed payment with the same
    absolute amount. Payments sort before reversals on the same date. Reversals with a null unit
    or date stay unmatched.
    """
    amount = col("importe")
    match_keys = ["id_uf", "size"]
    payments = books.payments.drop("recibido").withColumn("size", F.abs(amount))
    negative_payments = payments.where(amount < 0)
    reversal_keys = negative_payments.select(match_keys).distinct()
    transactions = lookup_join(
        payments.dropna(subset="fecha"), reversal_keys, match_keys, "left_semi"
    )
    transactions = materialize(transactions.withColumn("reverses", amount < 0))

    # Track stack depth: +1 per payment, -1 per reversal. Payments and reversals alternate within
    # a level, so each reversal matches the previous transaction at its level.
    order_cols = ["fecha", "reverses", "id"]
    with_depth = with_window_measures(
        transactions,
        match_keys,
        order_cols,
        open=running_sum(signum(amount).cast("int")),
    )
    with_level = materialize(
        with_depth.withColumn("level", col("open") + col("reverses").cast("int"))
    )
    paired = with_window_measures(
        with_level,
        [*match_keys, "level"],
        order_cols,
        undone=max_before(struct(*order_cols)),
    )
    incomplete_reversals = negative_payments.where(isnull("id_uf") | isnull("fecha"))
    return (
        paired.where("reverses")
        .unionByName(incomplete_reversals, allowMissingColumns=True)
        .select(
            "id",
            "id_uf",
            "fecha",
            "importe",
            col("undone.id").alias("reversed_id"),
            datediff("fecha", "undone.fecha").alias("days_later"),
        )
    )
