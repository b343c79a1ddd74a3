"""Payment analytics in dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, year

from prorrata.accounts.billed import (
    get_calendar_entry,
    get_statement_months,
    with_calendar,
)
from prorrata.accounts.rates import to_dollars, with_exchange_rate
from prorrata.functions.calendar import month_of
from prorrata.functions.money import total
from prorrata.operators.joins import salted_join
from prorrata.sources.books import Books


def payments_in_dollars(books: Books) -> DataFrame:
    """Convert each payment to dollars using the exchange rate as of its payment date."""
    payments_with_rates = with_exchange_rate(
        books.payments.select("id", "fecha", "importe"), books, "fecha"
    )
    return payments_with_rates.withColumn("importe_usd", to_dollars("importe"))


def late_payment_loss(books: Books) -> DataFrame:
    """Sum the dollar value late payments lost after the first due date, by consortium and year."""
    due_rates = with_exchange_rate(
        get_statement_months(books), books, "first_due"
    ).select("id_consorcio", "month", "first_due", col("rate").alias("due_rate"))
    units = with_calendar(books.units, due_rates, "first_due", "due_rate")
    calendar_entry = get_calendar_entry(month_of("fecha"))
    enriched_payments = salted_join(
        books.money_in().payments, units, "id_uf", "inner"
    ).withColumns(
        {
            "first_due": calendar_entry["first_due"],
            "due_rate": calendar_entry["due_rate"],
        }
    )
    late_payments = with_exchange_rate(
        enriched_payments.where(col("fecha") > col("first_due")), books, "fecha"
    )
    loss = to_dollars("importe", "due_rate") - to_dollars("importe")
    return late_payments.groupBy("id_consorcio", year("fecha").alias("anio")).agg(
        count("*").alias("late_payments"),
        total("importe").alias("late_amount"),
        count_if(isnull("due_rate")).alias("unpriced"),
        total(loss).alias("loss_usd"),
    )
