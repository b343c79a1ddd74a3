"""Read input files from their landing paths or from staging tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    unix_millis,
    xxhash64,
)

from prorrata.operators.joins import lookup_join
from prorrata.operators.ordered import with_window_measures, row_number
from prorrata.sources.books import Books
from prorrata.sources.scratch import materialize

FILES_PER_MILLISECOND = 1_000_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as `id_linea`, `archivo`, `nro_linea`, `recibido` and `linea`.

    `recibido` is the file's modification time. Line ids are ordered by that time, then file name,
    then position in the file. Large files are read in parallel. Partition directories such as
    ``entrega=3`` add a column.
    """
    return number_lines(_with_file_metadata(spark.read.text(path)))


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines as files arrive. Apply `number_lines` per micro-batch to match `read_lines`."""
    return _with_file_metadata(spark.readStream.text(path))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add line ids and line numbers to raw reader output. Staged lines are already numbered."""
    if "id_linea" in lines.columns:
        return lines
    lines = materialize(lines.withColumn("place", monotonically_increasing_id()))
    order_by = ["recibido", "archivo", "block", "place"]
    numbered = materialize(
        with_window_measures(lines, [], order_by, id_linea=row_number())
    )
    first_line_ids = numbered.groupBy("archivo").agg(F.min("id_linea").alias("start"))
    return (
        lookup_join(numbered, first_line_ids, "archivo")
        .withColumn("nro_linea", (col("id_linea") - col("start") + 1).cast("int"))
        .drop("block", "place", "start")
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read whole UTF-8 files into `contenido`, assigning `id_archivo` by modification time."""
    documents = spark.read.text(path, wholetext=True).select(
        *_file_metadata_columns(), _strip_bom().alias("contenido")
    )
    return with_window_measures(
        materialize(documents), [], ["recibido", "archivo"], id_archivo=row_number()
    )


def stream_documents(spark: SparkSession, path: str) -> DataFrame:
    """Stream whole files like `read_documents`. Ids increase with file modification time."""
    raw_df = spark.readStream.text(path, wholetext=True)
    modified_ms = unix_millis("_metadata.file_modification_time")
    tie_breaker = pmod(xxhash64("_metadata.file_path"), lit(FILES_PER_MILLISECOND))
    return raw_df.select(
        *(name for name in raw_df.columns if name != "value"),
        (modified_ms * FILES_PER_MILLISECOND + tie_breaker).alias("id_archivo"),
        *_file_metadata_columns(),
        _strip_bom().alias("contenido"),
    )


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Return a hash that changes when a file under `paths` is added, removed or modified."""
    files = spark.read.load([*paths], "binaryFile", recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]


def _with_file_metadata(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(
        *(name for name in raw_df.columns if name != "value"),
        *_file_metadata_columns(),
        col("_metadata.file_block_start").alias("block"),
        _strip_bom().alias("linea"),
    )


def _file_metadata_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("archivo"),
        col("_metadata.file_modification_time").cast("timestamp_ntz").alias("recibido"),
    ]


def _strip_bom() -> Column:
    return regexp_replace("value", r"\A\x{FEFF}", "")


@dataclass(frozen=True)
class FileKind:
    """An input file type: its staging table and, for shared tables, its `tipo` discriminator."""

    table: str
    tipo: str | None = None

    def locations(self, books: Books, path: str | None = None) -> list[str]:
        """Return the paths that `read` would load."""
        return books.table(self.table).inputFiles() if path is None else [path]

    def read(self, books: Books, path: str | None = None) -> DataFrame:
        """Read the files at `path` in the staging layout, or the staged rows if `path` is None."""
        if path is None:
            staged = books.table(self.table)
            return (
                staged if self.tipo is None else staged.where(col("tipo") == self.tipo)
            )
        if self.table == "archivo_gastos":
            return read_documents(books.spark, path)
        lines = read_lines(books.spark, path)
        if self.table == "archivo_personas" and "entrega" not in lines.columns:
            return lines.withColumn("entrega", lit(1))
        return lines


PEOPLE_FILES = FileKind("archivo_personas")
CONSORTIUM_FILES = FileKind("archivo_maestros", "consorcios")
UNIT_FILES = FileKind("archivo_maestros", "unidades")
HOLDER_FILES = FileKind("archivo_vinculos")
MONTHLY_CHARGE_FILES = FileKind("archivo_gastos", "servicios")
EXTRAORDINARY_CHARGE_FILES = FileKind("archivo_gastos", "extraordinarios")
PAYMENT_FILES = FileKind("archivo_pagos")
