"""A payment archive partitioned by period, with an incrementally refreshed totals table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, date_format, lit, zeroifnull

from prorrata.functions.money import TOTAL_TYPE, total
from prorrata.operators.merge import upsert
from prorrata.operators.series import split_at
from prorrata.sources import filesystem
from prorrata.sources.schemas import TABLE_SCHEMAS
from prorrata.sources.scratch import empty_table
from prorrata.sources.store import Store

UNDATED_PARTITION = "undated"
ARCHIVE_SCHEMA = f"{TABLE_SCHEMAS['pago']}, period string"
TOTALS_SCHEMA = f"period string, rows bigint, amount {TOTAL_TYPE}, refreshes int"


class PaymentArchive:
    """Payments partitioned as ``payments/period=yyyy-MM`` by payment date, even for late arrivals."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.store = Store(spark, folder)
        self.path = f"{self.store.folder}/payments"

    def payments(self) -> DataFrame:
        """Return the archived payments."""
        if not filesystem.list_names(self.spark, self.path):
            return empty_table(self.spark, ARCHIVE_SCHEMA)
        return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(self.path)

    def totals(self) -> DataFrame:
        """Return each period's `rows`, `amount` and number of `refreshes` since the initial load."""
        return self.store.read("period_totals", or_empty=TOTALS_SCHEMA)

    def load(self, payments: DataFrame) -> None:
        """Append new payments, reading and writing only the affected partitions.

        Totals for those partitions are then recomputed from the archive itself, so rerunning a
        load recovers from an interruption.
        """
        period = coalesce(date_format("fecha", "yyyy-MM"), lit(UNDATED_PARTITION))
        incoming = payments.withColumn("period", period)
        # Safe to collect: at most one row per calendar month.
        periods = [row.period for row in incoming.select("period").distinct().collect()]
        partition_filter = col("period").isin(periods)
        new_payments = incoming.join(
            self.payments().where(partition_filter), "id", "left_anti"
        )
        new_payments.hint("rebalance", "period").write.partitionBy("period").parquet(
            self.path, "append"
        )

        previous_totals = self.totals()
        is_refreshed = ~col("rows").eqNullSafe(col("earlier")) & lit(
            "period_totals" in self.store
        )
        updated_totals = (
            self.payments()
            .where(partition_filter)
            .groupBy("period")
            .agg(count("*").alias("rows"), total("importe").alias("amount"))
            .join(
                previous_totals.drop("amount").withColumnRenamed("rows", "earlier"),
                "period",
                "left",
            )
            .withColumn("refreshes", zeroifnull("refreshes") + is_refreshed.cast("int"))
        )
        self.store.save(
            "period_totals", upsert(previous_totals, updated_totals, "period")
        )


def refresh_history(
    archive: PaymentArchive, payments: DataFrame, cutoffs: list[date]
) -> DataFrame:
    """Archive payments in batches split at the arrival cutoffs; return initial and final totals."""
    for batch in split_at(payments, "recibido", sorted(cutoffs)):
        archive.load(batch)
        if "opening_totals" not in archive.store:
            archive.store.save("opening_totals", archive.totals())
    initial_totals = archive.store.read("opening_totals").select(
        "period", col("rows").alias("rows_before"), col("amount").alias("amount_before")
    )
    return (
        archive.totals()
        .join(initial_totals, "period", "left")
        .select(
            "period",
            zeroifnull("rows_before").alias("rows_before"),
            zeroifnull("amount_before").alias("amount_before"),
            col("rows").alias("rows_after"),
            col("amount").alias("amount_after"),
            "refreshes",
        )
    )
