"""Streaming payment aggregates. Late-arriving payments are attributed to their payment date."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnull, when, year

from prorrata.accounts.paid import (
    aggregate_payments_by_consortium,
    aggregate_payments_by_unit,
)
from prorrata.functions.calendar import calendar_week
from prorrata.functions.money import EXACT_SHARE_TYPE, TOTAL_TYPE, exact_share, total
from prorrata.operators.joins import lookup_join, salted_join
from prorrata.sources.store import Tables
from prorrata.streaming.job import MergeOnReadTable, StreamJob

# A payment that is received more than this many days after its date restates a past week.
LATE_AFTER_DAYS = 7
# A gap of more than this many days between payments ends a session.
SESSION_GAP_DAYS = 45


class WeeklyCollection(StreamJob):
    """Sums weekly collections per building, quarantining payments without a date or known unit."""

    @cached_property
    def table(self) -> MergeOnReadTable:
        schema = (
            f"id_consorcio bigint, anio int, semana int, payments bigint, collected {TOTAL_TYPE}, "
            f"late_payments bigint, late_amount {TOTAL_TYPE}"
        )
        return MergeOnReadTable(
            self.store, "weekly_totals", ["id_consorcio", "anio", "semana"], schema
        )

    def absorb(self, batch_df: DataFrame) -> Tables:
        is_late = col("late")
        weekly_totals_df = aggregate_payments_by_consortium(
            self.books.replacing(pago=batch_df),
            anio=year("fecha"),
            semana=calendar_week("fecha"),
            late=datediff("recibido", "fecha") > LATE_AFTER_DAYS,
        )
        deltas_df = weekly_totals_df.dropna(subset=self.table.keys).select(
            *self.table.keys,
            "payments",
            col("paid").alias("collected"),
            when(is_late, col("payments")).alias("late_payments"),
            when(is_late, col("paid")).alias("late_amount"),
        )
        joined_df = salted_join(batch_df, self.books.units, "id_uf")
        quarantined_df = joined_df.where(
            isnull("fecha") | isnull("id_consorcio")
        ).select(batch_df.columns)
        return {
            **self.table.upsert(self.table.plus(deltas_df)),
            "set_aside": quarantined_df,
        }


class UnitBalances(StreamJob):
    """Maintains each unit's exact balance from the charge and payment streams."""

    @cached_property
    def table(self) -> MergeOnReadTable:
        schema = (
            f"id_uf bigint, billed {EXACT_SHARE_TYPE}, paid {TOTAL_TYPE}, balance {EXACT_SHARE_TYPE}, "
            "payments bigint, last_payment date"
        )
        return MergeOnReadTable(self.store, "unit_balances", ["id_uf"], schema)

    def prepare(self, charges_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        return charges_df.select("id_expensa", "importe").unionByName(
            payments_df.select("id_uf", "fecha", "importe"), allowMissingColumns=True
        )

    def absorb(self, batch_df: DataFrame) -> Tables:
        # Shares are exact, so a building's charges can be summed before allocating them to units.
        charged_df = (
            batch_df.join(self.books.statements, "id_expensa")
            .groupBy("id_consorcio")
            .agg(total("importe").alias("charged"))
        )
        billed_df = lookup_join(
            self.books.units, charged_df, "id_consorcio", "inner"
        ).select("id_uf", exact_share("charged").alias("billed"))
        paid_df = (
            aggregate_payments_by_unit(self.books.replacing(pago=batch_df))
            .join(self.books.units, "id_uf", "left_semi")
            .select("id_uf", "paid", "payments", col("last_paid").alias("last_payment"))
        )
        deltas_df = billed_df.unionByName(paid_df, allowMissingColumns=True)
        balances_df = self.table.plus(deltas_df, greatest=["last_payment"])
        return self.table.upsert(
            balances_df.withColumn("balance", col("billed") - col("paid"))
        )


class PaymentSessions(StreamJob):
    """Sessionizes payments per unit. A late-arriving payment may extend a session or merge two."""

    @cached_property
    def table(self) -> MergeOnReadTable:
        schema = f"id_uf bigint, first_date date, last_date date, payments bigint, amount {TOTAL_TYPE}"
        return MergeOnReadTable(self.store, "payment_spells", ["id_uf"], schema)

    def prepare(self, payments_df: DataFrame) -> DataFrame:
        return (
            payments_df.select("id_uf", "fecha", "importe")
            .dropna()
            .where(col("importe") > 0)
        )

    def absorb(self, batch_df: DataFrame) -> Tables:
        daily_totals_df = batch_df.groupBy(
            "id_uf", col("fecha").alias("first_date")
        ).agg(
            F.max("fecha").alias("last_date"),
            count("*").alias("payments"),
            total("importe").alias("amount"),
        )
        window = Window.partitionBy("id_uf").orderBy("first_date")
        previous_end = F.max("last_date").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_session = datediff("first_date", previous_end) <= SESSION_GAP_DAYS
        sessions_df = (
            daily_totals_df.unionByName(self.table.matching(batch_df))
            .withColumn(
                "opened", when(is_same_session, None).otherwise(col("first_date"))
            )
            .withColumn("first_date", F.max("opened").over(window))
            .groupBy("id_uf", "first_date")
            .agg(
                F.max("last_date").alias("last_date"),
                F.sum("payments").alias("payments"),
                total("amount").alias("amount"),
            )
        )
        return self.table.upsert(sessions_df)
