"""Streaming imports that validate files on arrival using the same rules as the batch imports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count, isnull, lit, size, struct

from prorrata.functions.calendar import year_and_month
from prorrata.functions.money import AMOUNT, TOTAL_TYPE
from prorrata.imports import monthly_charges, people
from prorrata.imports.bank_payments import (
    ARRIVAL_ORDER,
    validate_payment_lines,
    filter_valid_lines,
)
from prorrata.imports.charge_records import RECORD_ORDER, resolve_record_consortia
from prorrata.imports.references import get_unique_units_by_bank_key
from prorrata.operators.joins import build_range_filter
from prorrata.operators.merge import get_latest_records
from prorrata.sources.books import Books
from prorrata.sources.delimited import select_quarantined_lines
from prorrata.sources.files import number_lines
from prorrata.sources.schemas import TABLE_SCHEMAS
from prorrata.sources.scratch import materialize
from prorrata.sources.store import Store, Tables
from prorrata.streaming.job import MergeOnReadTable, StreamJob


class PeopleMerge(StreamJob):
    """Merges people files incrementally, producing the same table as a single batch import.

    Files must land in ``entrega=N`` directories. Each person's history is kept per delivery, so a
    late-arriving delivery does not overwrite a newer one. A file that duplicates a DNI within its
    delivery retracts the row merged by an earlier batch; `people_withdrawn` logs these retractions.
    """

    SENDING = ["dni", "entrega"]

    @cached_property
    def table(self) -> MergeOnReadTable:
        schema = f"{TABLE_SCHEMAS['persona']}, last_entrega int, merges bigint"
        table = MergeOnReadTable(self.store, "people", ["dni"], schema)
        if table.name not in self.store:
            self.store.publish("stored people", replace=table.upsert(self._as_stored()))
        return table

    def absorb(self, batch_df: DataFrame) -> Tables:
        validated_df = materialize(people.validate_people(number_lines(batch_df)))
        valid_df = people.get_valid_people(validated_df)
        keys_df = validated_df.select(
            col("number").cast("bigint").alias("dni"), "entrega"
        ).dropna()
        flagged_df = valid_df.withColumn("kept", lit(True))
        incoming_df = materialize(
            keys_df.distinct().join(flagged_df, self.SENDING, "left")
        )
        history_df = self.store.read("people_sent", or_empty=incoming_df.schema)
        combined_df = history_df.join(incoming_df, "dni", "left_semi").withColumn(
            "new", lit(False)
        )
        combined_df = materialize(
            combined_df.unionByName(
                incoming_df.withColumn("new", lit(True))
            ).withColumn("batches", count("*").over(Window.partitionBy(self.SENDING)))
        )
        active_df = combined_df.where("kept AND batches = 1")
        retracted_df = combined_df.where("kept AND NOT new AND batches = 2").join(
            incoming_df, self.SENDING, "semi"
        )
        latest_df = get_latest_records(
            active_df, ["dni"], ["entrega"], count("*").alias("merges")
        )
        # If a person's only merged row is retracted, restore the original (null `merges` if none).
        reverted_df = (
            retracted_df.select("dni").distinct().join(active_df, "dni", "left_anti")
        )
        updates_df = latest_df.withColumnRenamed("entrega", "last_entrega").unionByName(
            reverted_df.join(self._as_stored(), "dni", "left"), allowMissingColumns=True
        )
        existing_df = self.table.matching(incoming_df).dropna(subset="merges")
        return {
            **self.table.upsert(updates_df),
            "people_sent": incoming_df,
            "people_withdrawn": retracted_df.select(self.SENDING),
            "people_log": people.build_action_log(
                active_df.where("new").select(valid_df.columns), existing_df
            ),
            "people_errors": people.build_error_log(validated_df),
            "people_quarantine": people.get_malformed_lines(validated_df),
        }

    def result(self) -> DataFrame:
        return self.table.rows().dropna(subset="merges")

    def _as_stored(self) -> DataFrame:
        merge_defaults = {"last_entrega": lit(None).cast("int"), "merges": lit(0)}
        return self.books.people.withColumns(merge_defaults)


class BankPayments(StreamJob):
    """Deduplicates new payments from bank files and upserts later corrections."""

    def __init__(self, books: Books, store: Store) -> None:
        super().__init__(books, store)
        self._units = materialize(get_unique_units_by_bank_key(books))

    @cached_property
    def table(self) -> MergeOnReadTable:
        audit_fields = f"times_sent bigint, lowest {AMOUNT}, highest {AMOUNT}"
        schema = f"{TABLE_SCHEMAS['pago']}, id_linea struct<file string, line bigint>, {audit_fields}"
        return MergeOnReadTable(self.store, "new_payments", ["id"], schema)

    def absorb(self, batch_df: DataFrame) -> Tables:
        # Lines read from a directory are numbered per batch, so they must sort by file name first.
        file_name = lit("") if "id_linea" in batch_df.columns else col("archivo")
        line_position = struct(file_name.alias("file"), col("id_linea").alias("line"))
        batch_df = materialize(validate_payment_lines(number_lines(batch_df)))
        id_filter = build_range_filter(batch_df, "id")
        valid_df = filter_valid_lines(batch_df.withColumn("id_linea", line_position))
        amount = col("importe")
        incoming_df = (
            valid_df.join(self.books.payments.where(id_filter), "id", "left_anti")
            .join(self._units, "bank_key", "left")
            .withColumns({"times_sent": lit(1), "lowest": amount, "highest": amount})
        )
        latest_df = get_latest_records(
            incoming_df.drop("bank_key").unionByName(
                self.table.matching(valid_df, within=id_filter)
            ),
            ["id"],
            ARRIVAL_ORDER,
            F.sum("times_sent").alias("times_sent"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
        return {
            **self.table.upsert(latest_df),
            "payments_quarantine": select_quarantined_lines(batch_df),
        }

    def result(self) -> DataFrame:
        is_corrected = (col("lowest") != col("highest")).alias("corrected")
        return self.table.rows().select(
            "id", "id_uf", "fecha", "importe", "times_sent", is_corrected
        )


class ChargeFiles(StreamJob):
    """Maintains each building's monthly total of ordinary charges from the latest charge file."""

    has_state = True

    def __init__(self, books: Books, store: Store, year: int) -> None:
        super().__init__(books, store)
        self.year = year

    @cached_property
    def table(self) -> MergeOnReadTable:
        schema = (
            "id_consorcio bigint, anio int, mes int, id_archivo bigint, charges int, "
            f"total {TOTAL_TYPE}, versions bigint, total_change {TOTAL_TYPE}"
        )
        return MergeOnReadTable(
            self.store, "monthly_totals", ["id_consorcio", "anio", "mes"], schema
        )

    def prepare(self, files_df: DataFrame) -> DataFrame:
        version = struct(
            *RECORD_ORDER,
            size(array_compact("amounts")).alias("charges"),
            monthly_charges.record_total().alias("total"),
        )
        # Aggregate only valid records so the state has one entry per building and month.
        return (
            self._placed(files_df)
            .where(isnull("reason"))
            .groupBy("id_consorcio", *year_and_month())
            .agg(
                F.min(version).alias("first"),
                F.max(version).alias("last"),
                count("*").alias("versions"),
            )
        )

    def side_outputs(self, files_df: DataFrame) -> Tables:
        return {
            "quarantine": monthly_charges.build_monthly_quarantine(
                self._placed(files_df)
            )
        }

    def absorb(self, batch_df: DataFrame) -> Tables:
        delta = (col("last.total") - col("first.total")).alias("total_change")
        return self.table.upsert(
            batch_df.select(*self.table.keys, "last.*", "versions", delta)
        )

    def _placed(self, files_df: DataFrame) -> DataFrame:
        return resolve_record_consortia(
            monthly_charges.read_monthly_records(files_df, self.year), self.books
        )
