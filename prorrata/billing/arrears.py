"""What each unit owes, with late fees or with interest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    greatest,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from prorrata.accounts.billed import compute_unit_dues
from prorrata.accounts.paid import aggregate_payments_by_unit, unit_months
from prorrata.functions.calendar import (
    month_index,
    month_of,
    month_range,
    month_start,
    year_and_month,
)
from prorrata.functions.money import (
    LATE_RATE,
    round_to_cents,
    late_fee,
    round_to_cents_or_zero,
    total,
)
from prorrata.sources.books import Books


def arrears_by_unit_month(books: Books) -> DataFrame:
    """Each unit's late fee for every billed month, from that month's payments alone."""
    months = unit_months(books).withColumn(
        "late_fee", round_to_cents(late_fee("due", "paid"))
    )
    pending = round_to_cents(col("due") - col("paid") + col("late_fee")).alias(
        "total_pending"
    )
    return months.select("id_uf", *year_and_month(), "due", "paid", "late_fee", pending)


def financial_state(books: Books, year: int, month: int) -> DataFrame:
    """Every unit's balance brought forward, and the month's due, payments, late fee and close."""
    current = month_index(year, month)
    books = books.through(current)
    billed_now = col("month") == current
    paid_now = col("fecha") >= month_start(current)
    dues = (
        compute_unit_dues(books)
        .groupBy("id_uf")
        .agg(
            total("due", ~billed_now).alias("due_before"),
            total("due", billed_now).alias("due"),
            F.min(when(billed_now, col("first_due"))).alias("first_due"),
            F.min(when(billed_now, col("second_due"))).alias("second_due"),
        )
    )
    payments = books.payments.groupBy("id_uf").agg(
        total("importe", ~paid_now).alias("paid_before"),
        total("importe", paid_now).alias("paid"),
        F.min(when(paid_now, col("fecha"))).alias("first_paid"),
        F.max(when(paid_now, col("fecha"))).alias("last_paid"),
    )
    opening = col("due_before") - col("paid_before")
    fee = round_to_cents(late_fee("due", "paid"))
    return (
        books.units.join(dues, "id_uf", "left")
        .join(payments, "id_uf", "left")
        .withColumns(
            {
                name: round_to_cents_or_zero(name)
                for name in ("due_before", "due", "paid_before", "paid")
            }
        )
        .select(
            "id_uf",
            round_to_cents(opening).alias("opening_balance"),
            "due",
            "paid",
            fee.alias("late_fee"),
            round_to_cents(opening + col("due") - col("paid") + fee).alias(
                "closing_balance"
            ),
        )
    )


def compound_arrears(books: Books, first: int, last: int) -> DataFrame:
    """Carry each unit's balance from month `first` to `last`, charging the late rate on debt.

    Rounding and the interest-free credit make each month depend on the one before in a way no
    window expresses. So a unit's months, one entry each, are folded inside its row.
    """
    books = books.since(first).through(last)

    def by_month(rows: DataFrame, amount: str) -> DataFrame:
        entries = collect_list(struct("month", amount))
        return rows.groupBy("id_uf").agg(
            map_from_entries(entries).alias(f"{amount}_by_month")
        )

    def amount(name: str, month: Column) -> Column:
        return round_to_cents_or_zero(try_element_at(f"{name}_by_month", month))

    def interest(balance: Column) -> Column:
        return round_to_cents(greatest(balance, lit(0)) * lit(LATE_RATE))

    def add_month(balances: Column, month: Column) -> Column:
        opening = element_at(balances, -1)
        closing = (
            opening + interest(opening) + amount("due", month) - amount("paid", month)
        )
        return concat(balances, array(round_to_cents(closing)))

    months = month_range(first, last)
    month = col("month")
    opening = col("balances")[month - first]
    closing = col("balances")[month - first + 1]
    return (
        books.units.join(by_month(compute_unit_dues(books), "due"), "id_uf", "left")
        .join(
            by_month(
                aggregate_payments_by_unit(books, month=month_of("fecha")), "paid"
            ),
            "id_uf",
            "left",
        )
        .withColumn(
            "balances", aggregate(months, array(round_to_cents(lit(0))), add_month)
        )
        .withColumn("month", explode(months))
        .select(
            "id_uf",
            *year_and_month(),
            opening.alias("opening_balance"),
            interest(opening).alias("interest"),
            amount("due", month).alias("due"),
            amount("paid", month).alias("paid"),
            closing.alias("closing_balance"),
        )
    )
