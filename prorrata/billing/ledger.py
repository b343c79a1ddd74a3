"""Per-unit ledger entries, payment application and debt aging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from prorrata.accounts.billed import compute_unit_dues
from prorrata.accounts.paid import aggregate_payments_by_unit
from prorrata.functions.calendar import (
    MAX_CALENDAR_MONTHS,
    date_in_month,
    month_index,
    year_and_month,
)
from prorrata.functions.money import CENT, round_to_cents, round_to_cents_or_zero, total
from prorrata.operators.joins import lookup_join, salted_join
from prorrata.operators.ordered import (
    with_window_measures,
    row_number,
    running_sum,
    search_sorted,
)
from prorrata.sources.books import Books
from prorrata.sources.scratch import materialize

# Aging buckets: output column name -> minimum age in months.
AGE_BANDS = {"age_0": 0, "age_1_2": 1, "age_3_5": 3, "age_6_11": 6, "age_12_plus": 12}


def unit_ledger(books: Books) -> DataFrame:
    """Return each unit's dues and payments with a running balance; a positive balance is debt."""
    dues = compute_unit_dues(books).select(
        "id_uf", date_in_month("month").alias("entry_date"), col("due").alias("amount")
    )
    payments = salted_join(
        books.payments.dropna(subset="fecha"), books.units, "id_uf", "left_semi"
    )
    credits = payments.select(
        "id_uf",
        col("fecha").alias("entry_date"),
        col("id").alias("id_pago"),
        (-round_to_cents_or_zero("importe")).alias("amount"),
    )
    # Dues have a null payment id, so they sort before payments on the same date.
    entries = with_window_measures(
        materialize(credits.unionByName(dues, allowMissingColumns=True)),
        ["id_uf"],
        ["entry_date", "id_pago"],
        entry_no=row_number(),
        balance=running_sum("amount"),
    )
    entry_type = when(col("id_pago").isNull(), "DUE").otherwise("PAYMENT").alias("kind")
    balance = round_to_cents("balance").alias("balance")
    return entries.select(
        "id_uf", "entry_no", "entry_date", entry_type, "id_pago", "amount", balance
    )


def payment_application(books: Books) -> DataFrame:
    """Apply each payment to its unit's oldest outstanding dues (FIFO).

    Each due and payment spans an interval of the unit's cumulative dues or payments. The applied
    amount is the overlap of the two intervals, which avoids sequential processing: each payment
    searches the cumulative dues for the billed months containing its first and last cent.
    """
    incoming = books.money_in().payments.dropna(subset="id_uf").drop("recibido")
    payments = with_window_measures(
        incoming, ["id_uf"], ["fecha", "id"], paid_to=running_sum("importe")
    )
    dues = sort_array(collect_list(struct("month", "owed")))
    schedules = (
        compute_unit_dues(books)
        .where(col("due") > 0)
        .withColumn("owed", _cumulative_due())
        .groupBy("id_uf")
        .agg(dues["month"].alias("months"), dues["owed"].alias("owed"))
    )
    paid_to = col("paid_to")
    paid_from = paid_to - col("importe")
    matched = lookup_join(payments, schedules, "id_uf", "inner")
    matched = matched.withColumn("first_cent", round_to_cents(paid_from + lit(CENT)))
    matched = search_sorted(matched, "owed", "first_cent", "first", MAX_CALENDAR_MONTHS)
    matched = search_sorted(matched, "owed", "paid_to", "last", MAX_CALENDAR_MONTHS)

    owed_from = get("owed", col("due_no") - 1)
    owed_to = get("owed", "due_no")
    return (
        matched.withColumn("due_no", explode(sequence("first", "last")))
        .where(col("due_no") < size("months"))
        .select(
            col("id").alias("id_pago"),
            *year_and_month(get("months", "due_no")),
            "id_uf",
            round_to_cents(
                least(paid_to, owed_to) - greatest(paid_from, owed_from)
            ).alias("applied"),
            (paid_to >= owed_to).alias("settles"),
        )
    )


def debt_aging(books: Books, year: int, month: int) -> DataFrame:
    """Bucket each unit's month-end debt by age, applying credit to the oldest dues first."""
    as_of_month = month_index(year, month)
    books = books.through(as_of_month)
    negative_dues = F.sum(least("due", lit(0))).over(Window.partitionBy("id_uf"))
    credit = greatest(round_to_cents_or_zero("paid") - negative_dues, lit(0))
    age = as_of_month - col("month")
    band = coalesce(
        *(when(age >= min_age, name) for name, min_age in reversed(AGE_BANDS.items()))
    )
    return (
        compute_unit_dues(books)
        .join(aggregate_payments_by_unit(books), "id_uf", "left")
        .withColumns(
            {
                "open": round_to_cents(least("due", _cumulative_due() - credit)),
                "band": band,
            }
        )
        .where(col("open") > 0)
        .groupBy("id_uf")
        .agg(
            *(total("open", col("band") == name).alias(name) for name in AGE_BANDS),
            total("open").alias("total_open"),
            date_in_month(F.min("month")).alias("oldest_open"),
        )
    )


def _cumulative_due() -> Column:
    month_window = Window.partitionBy("id_uf").orderBy("month")
    return round_to_cents(F.sum(greatest("due", lit(0))).over(month_window))
