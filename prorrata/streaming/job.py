"""Shared streaming infrastructure. Each batch's outputs are committed atomically, exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from prorrata.session import fixed_partitions
from prorrata.sources.books import Books
from prorrata.sources.scratch import materialize, temporary_tables
from prorrata.sources.store import Store, Tables

COMPACT_AFTER_BATCHES = 32
LAST_BATCH_KEY = "last batch"


class MergeOnReadTable:
    """A stored table that supports upserts by key without rewriting unchanged rows.

    An upsert appends rows with a higher version, and reads return the latest version of each
    key. Periodic compaction rewrites the table without the superseded rows.
    """

    def __init__(
        self, store: Store, name: str, keys: Sequence[str], schema: str
    ) -> None:
        self.store = store
        self.name = name
        self.keys = [*keys]
        self._schema = f"{schema}, _version int"

    def rows(self) -> DataFrame:
        """Return the current rows."""
        return self._newest(self._versions())

    def matching(self, batch_df: DataFrame, within: Column | None = None) -> DataFrame:
        """Return current rows for the batch's keys, which must all pass the `within` pre-filter."""
        versions_df = (
            self._versions() if within is None else self._versions().where(within)
        )
        return self._newest(
            versions_df.join(batch_df.select(self.keys).distinct(), self.keys, "semi")
        )

    def plus(self, deltas_df: DataFrame, greatest: Sequence[str] = ()) -> DataFrame:
        """Sum the deltas with the current rows for their keys; `greatest` columns take the max."""
        deltas_df = materialize(deltas_df)
        sum_columns = deltas_df.drop(*self.keys, *greatest).columns
        combined_df = deltas_df.union(
            self.matching(deltas_df).select(deltas_df.columns)
        )
        return combined_df.groupBy(self.keys).agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in sum_columns),
            *(F.max(name).alias(name) for name in greatest),
        )

    def upsert(self, rows: DataFrame) -> Tables:
        """Return versioned `rows` that, once appended, supersede all earlier rows for their keys."""
        versioned_df = rows.withColumn("_version", lit(self.store.writes))
        return {self.name: versioned_df.to(StructType.fromDDL(self._schema))}

    def compact_if_due(self) -> None:
        """Compact the table once it has more than `COMPACT_AFTER_BATCHES` directories."""
        if (
            self.name in self.store
            and len(self.store.paths(self.name)) > COMPACT_AFTER_BATCHES
        ):
            self.store.publish(f"compact {self.name}", replace=self.upsert(self.rows()))

    def _versions(self) -> DataFrame:
        return self.store.read(self.name, or_empty=self._schema)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(self.keys).orderBy(desc("_version")))
        return (
            versions_df.withColumn("_age", rank)
            .where(col("_age") == 1)
            .drop("_age", "_version")
        )


class StreamJob(ABC):
    """Base class for jobs that stream into a store, with access to the static tables in `books`.

    Checkpoints are kept in the store's directory, so a new job on that directory resumes from them.
    """

    # Whether `prepare` aggregates in Spark's state store; if so, a batch holds the updated groups.
    has_state = False
    table: MergeOnReadTable | None = None
    # Compaction sort order for the tables that batches read with a range filter.
    sort_orders: Mapping[str, Sequence[str]] = {}

    def __init__(self, books: Books, store: Store) -> None:
        self.books, self.store = books, store

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that feeds `absorb`. Defaults to the single input."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> Tables:
        """Process a micro-batch and return the rows to append to each of the job's tables."""

    def result(self) -> DataFrame:
        """Return the job's current main output. Defaults to the rows of `table`."""
        return self.table.rows()

    def side_outputs(self, *streams: DataFrame) -> Tables:
        """Return streams to write unchanged, keyed by the name of their Parquet directory."""
        return {}

    def start(self, *streams: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start the job's queries, with a trigger such as ``processingTime="1 minute"``."""
        output_mode = "update" if self.has_state else "append"
        main_writer = self.prepare(*streams).writeStream.outputMode(output_mode)
        writers: dict[str, DataStreamWriter] = {
            "main": main_writer.foreachBatch(self.publish_batch)
        }
        for name, df in self.side_outputs(*streams).items():
            writers[name] = df.writeStream.option("path", f"{self.store.folder}/{name}")
        # A stateful query's partition count is permanently fixed when it first starts.
        with fixed_partitions(self.books.spark) if self.has_state else nullcontext():
            return [
                (writer.trigger(**trigger) if trigger else writer).start(
                    checkpointLocation=f"{self.store.folder}/_checkpoints/{name}"
                )
                for name, writer in writers.items()
            ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(*streams, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    @temporary_tables()
    def publish_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and commit a micro-batch, unless it was already committed before a restart."""
        if self.has_state:
            # Spark commits state when the batch is evaluated, so evaluate it once, even on replay.
            batch_df = materialize(batch_df, self.books.spark)
        last_batch_id = self.store.note(LAST_BATCH_KEY)
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        label = f"batch {batch_id}"
        outputs = self.absorb(batch_df)
        self.store.note_with(label, LAST_BATCH_KEY, batch_id)
        self.store.publish(label, append=outputs)
        for name in outputs:
            if self.table is not None and name == self.table.name:
                self.table.compact_if_due()
            else:
                self.store.compact(name, self.sort_orders.get(name, ()))
