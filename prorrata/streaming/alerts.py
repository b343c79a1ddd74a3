"""Alerts and notices generated from the payment stream, which must be ordered by arrival time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    greatest,
    lit,
    struct,
    to_date,
    unix_date,
)

from prorrata.accounts.billed import get_billed_months
from prorrata.functions.calendar import month_of, year_and_month
from prorrata.functions.money import AMOUNT, TOTAL_TYPE, round_to_cents, total, unit_due
from prorrata.operators.joins import lookup_join, build_range_filter
from prorrata.operators.merge import find_duplicate_keys
from prorrata.operators.ordered import with_window_measures, row_number, running_min
from prorrata.sources.books import Books
from prorrata.sources.scratch import materialize
from prorrata.sources.store import Store, Tables
from prorrata.streaming.job import StreamJob

# Days after the second due date within which payment must be received.
GRACE_PERIOD_DAYS = 3


class DuplicatePaymentAlerts(StreamJob):
    """Flags payments with the same unit, date and amount as any earlier one, regardless of age."""

    SAME = ["id_uf", "fecha", "importe"]
    ALERTS = (
        f"id bigint, id_uf bigint, fecha date, importe {AMOUNT}, original_id bigint, "
        "copy_no bigint, days_later int"
    )
    sort_orders = {"seen_payments": ["fecha", "id"]}

    def prepare(self, payments_df: DataFrame) -> DataFrame:
        return payments_df.dropna(subset=self.SAME).where(col("importe") > 0)

    def absorb(self, batch_df: DataFrame) -> Tables:
        seen_df = self.store.read("seen_payments", or_empty=batch_df.schema)
        history_df = seen_df.where(build_range_filter(batch_df, "fecha"))
        matched_df = lookup_join(
            history_df, batch_df.select(self.SAME).distinct(), self.SAME, "left_semi"
        )
        combined_df = matched_df.withColumn("new", lit(False)).unionByName(
            batch_df.withColumn("new", lit(True))
        )
        duplicates_df = materialize(
            lookup_join(
                combined_df,
                find_duplicate_keys(combined_df, self.SAME),
                self.SAME,
                "left_semi",
            )
        )
        arrival_order = ["recibido", "id"]
        ranked_df = with_window_measures(
            duplicates_df,
            self.SAME,
            arrival_order,
            copy_no=row_number(),
            first=running_min(struct(arrival_order)),
        )
        alerts_df = ranked_df.where(col("new") & (col("copy_no") > 1)).select(
            "id",
            *self.SAME,
            col("first.id").alias("original_id"),
            "copy_no",
            datediff("recibido", "first.recibido").alias("days_later"),
        )
        return {"seen_payments": batch_df, "alerts": alerts_df}

    def result(self) -> DataFrame:
        return self.store.read("alerts", or_empty=self.ALERTS)


class OverdueNotices(StreamJob):
    """Emits a notice for each unit whose amount due is not received by the deadline.

    The stream's clock is the latest arrival date seen. Each batch evaluates the deadlines that the
    clock advances past, so every deadline is checked once, including for units that never pay.
    """

    NOTICES = (
        f"id_uf bigint, anio int, mes int, deadline date, due {TOTAL_TYPE}, paid {TOTAL_TYPE}, "
        f"shortfall {TOTAL_TYPE}"
    )
    sort_orders = {"receipts": ["month", "id_uf"]}

    def __init__(self, books: Books, store: Store) -> None:
        super().__init__(books, store)
        deadline = date_add("second_due", GRACE_PERIOD_DAYS).alias("deadline")
        months_df = get_billed_months(books).select(
            "id_consorcio", "month", "charged", deadline
        )
        self._deadlines = materialize(months_df)

    def prepare(self, payments_df: DataFrame) -> DataFrame:
        arrival_date = to_date("recibido").alias("day")
        return payments_df.select(
            "id_uf", month_of("fecha").alias("month"), arrival_date, "importe"
        )

    def absorb(self, batch_df: DataFrame) -> Tables:
        clock_df = batch_df.agg(F.max("day").alias("day"))
        previous_clock_df = self.store.read("clock", or_empty=clock_df.schema)
        expired_df = self._deadlines.where(
            _is_past(batch_df) & ~_is_past(previous_clock_df)
        )

        daily_totals_df = batch_df.groupBy("id_uf", "month", "day").agg(
            total("importe").alias("amount")
        )
        receipts_df = self.store.read(
            "receipts", or_empty=daily_totals_df.schema
        ).union(daily_totals_df)
        notices_df = (
            self.books.units.join(expired_df, "id_consorcio")
            .join(
                receipts_df.where(build_range_filter(expired_df, "month")),
                ["id_uf", "month"],
                "left",
            )
            .groupBy("id_uf", "month", "deadline", unit_due("charged").alias("due"))
            .agg(total("amount", col("day") <= col("deadline")).alias("paid"))
            .where(col("due") > greatest("paid", lit(0)))
            .select("id_uf", *year_and_month(), "deadline", "due", "paid")
            .withColumn("shortfall", round_to_cents(col("due") - col("paid")))
        )
        return {"clock": clock_df, "receipts": daily_totals_df, "notices": notices_df}

    def result(self) -> DataFrame:
        return self.store.read("notices", or_empty=self.NOTICES)


def _is_past(days_df: DataFrame) -> Column:
    """Return a predicate that checks whether `deadline` precedes the latest `day` in `days_df`."""
    latest_day = days_df.agg(F.max(unix_date("day"))).first()[0]
    return lit(False) if latest_day is None else unix_date("deadline") < latest_day
