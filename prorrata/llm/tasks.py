"""Run this package's Python code in Spark tasks on size-limited batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from prorrata.llm.corpus import text_or_empty
from prorrata.sources import filesystem
from prorrata.sources.scratch import new_scratch_path

# Intermediate arrays take tens of times as much memory as the slice itself.
SLICE_BYTES = 1 << 19
# Per-row overhead, so that slices of empty texts are also limited in size.
ROW_BYTES = 16

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship the package to the executors so that it does not need to be installed on them."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package = Path(__file__).parents[1]
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    fs, path = filesystem.resolve_hadoop_path(
        spark, f"{new_scratch_path(spark, 'code')}.zip"
    )
    with closing(fs.create(path, False)) as stream:
        stream.write(buffer.getvalue())
    context.addPyFile(fs.makeQualified(path).toString())
    _contexts_with_package.add(context)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `slice_bytes` bytes of text, without splitting any text."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // slice_bytes, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def map_slices(
    docs: DataFrame,
    func: Callable[[pa.Array, pa.Array], dict[str, Iterable]],
    schema: str,
) -> DataFrame:
    """Flat-map each slice's ids and non-null texts with `func`, which returns a dict of columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                yield pa.record_batch(func(batch["doc_id"][rows], batch["text"][rows]))

    distribute_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def map_text_column(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of the `text` column as an Arrow UDF, treating null text as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_text_slices(texts, slice_bytes):
                yield func(texts[rows])

    distribute_package(spark)
    return arrow_udf(run, return_type)(text_or_empty())
