"""Replay historical data through a streaming job to backfill or rebuild its tables."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    lit,
    to_date,
    unix_date,
    zeroifnull,
)

from prorrata.operators.series import split_at
from prorrata.session import run_concurrently
from prorrata.sources import filesystem
from prorrata.sources.store import Store
from prorrata.streaming.job import StreamJob

REPLAY_LABEL = "replay"


class TableExtent(NamedTuple):
    """The min and max of a table's ordering column (timestamps as epoch days) and its row count."""

    first: int
    last: int
    rows: int


def replay(job: StreamJob, batches: int, *sources: tuple[DataFrame, str]) -> DataFrame:
    """Replay each (DataFrame, ordering column) source through the job and return its result.

    Each source is split into `batches` ranges of that column, which are moved to the job's inbox
    in order. An interrupted replay resumes from the first undelivered range.
    """
    if batches < 1:
        raise ValueError("a replay needs at least one batch")
    spark, store = job.books.spark, job.store
    inbox_dir = f"{store.folder}/inbox"
    staging_dir = f"{store.folder}/_staging/{uuid4().hex}"
    extents = [_compute_extent(*source) for source in sources]
    _check_replay_label(store, f"{REPLAY_LABEL} of {extents} in {batches} batches")

    pending = {
        f"{source_id}/span-{batch_index}": batch_df
        for source_id, (source, extent) in enumerate(zip(sources, extents))
        for batch_index, batch_df in enumerate(
            _split_into_batches(*source, extent, batches)
        )
        if not filesystem.list_names(
            spark, f"{inbox_dir}/{source_id}/span-{batch_index}"
        )
    }
    run_concurrently(
        spark,
        (
            partial(df.write.parquet, f"{staging_dir}/{path}")
            for path, df in pending.items()
        ),
    )
    streams = [
        spark.readStream.schema(df.schema).parquet(f"{inbox_dir}/{source_id}/*")
        for source_id, (df, _) in enumerate(sources)
    ]
    for batch_index in range(batches):
        for batch_path in (
            path for path in pending if path.endswith(f"-{batch_index}")
        ):
            filesystem.move(
                spark, f"{staging_dir}/{batch_path}", f"{inbox_dir}/{batch_path}"
            )
        job.catch_up(*streams)
    return job.result()


def _check_replay_label(store: Store, label: str) -> None:
    """Record or verify the replay label; changed batch boundaries would drop or duplicate rows."""
    stored_label = store.note(REPLAY_LABEL)
    if stored_label is None:
        store.note_with(label, REPLAY_LABEL, label)
        store.publish(label)
    elif stored_label != label:
        raise ValueError(f"{store.folder} holds a {stored_label}, not a {label}")


def _compute_extent(df: DataFrame, order_by: str) -> TableExtent:
    position = (
        unix_date(to_date(order_by)) if _is_timestamp(df, order_by) else col(order_by)
    )
    bounds = (zeroifnull(agg_fn(position)) for agg_fn in (F.min, F.max))
    return TableExtent(*df.agg(*bounds, count("*")).first())


def _split_into_batches(
    df: DataFrame, order_by: str, extent: TableExtent, num_batches: int
) -> list[DataFrame]:
    range_size = extent.last - extent.first + 1
    boundaries = [
        lit(extent.first + range_size * i // num_batches) for i in range(1, num_batches)
    ]
    if _is_timestamp(df, order_by):
        boundaries = [date_from_unix_date(boundary) for boundary in boundaries]
    return split_at(df, order_by, boundaries)


def _is_timestamp(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column].startswith("timestamp")
