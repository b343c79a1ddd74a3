"""Jobs that export data with sensitive values pseudonymized or masked."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from prorrata.plans.outputs import open_output_store
from prorrata.privacy import exports
from prorrata.sources.books import Books

# Public salt for trial runs only. Use a secret salt for any export shared externally.
DEMO_SALT = "sal-de-prueba"


def pseudonymized_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str = DEMO_SALT,
    protections: Mapping[str, exports.PrivacyPolicy] | None = None,
) -> DataFrame:
    """Export the tables with sensitive values replaced by salted hashes.

    Returns a summary of the exported people.
    """
    store = open_output_store(spark, output_dir)
    protections = {**exports.DEFAULT_PRIVACY_POLICIES, **(protections or {})}
    exports.export_pseudonymized(Books.open(spark, data_dir), store, salt, protections)
    return exports.summarize_exported_people(store)


def masked_unit_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a directory of units with identity, contact, bank and address data masked."""
    directory = exports.build_masked_directory(Books.open(spark, data_dir))
    return open_output_store(spark, output_dir).save("unit_directory", directory)
