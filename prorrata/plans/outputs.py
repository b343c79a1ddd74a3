"""Helpers for resolving and opening a job's output location."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from prorrata.sources.books import Books, Warehouse
from prorrata.sources.scratch import new_scratch_path
from prorrata.sources.store import Store

log = logging.getLogger(__name__)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, falling back to a new scratch folder for trial runs."""
    folder = output_dir or new_scratch_path(spark, "output")
    log.info("Writing to %s", folder)
    return folder


def open_output_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Open the store in the job's output folder."""
    return Store(spark, resolve_output_folder(spark, output_dir))


def open_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    """Open a warehouse that reads from `data_dir` and writes changes to the job's output folder."""
    return Warehouse(
        Books.open(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
