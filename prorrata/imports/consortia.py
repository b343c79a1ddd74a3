"""Import the building registry, upserting by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull

from prorrata.functions.text import first_matching_label, name_key
from prorrata.imports.references import index_consortia_by_name
from prorrata.operators.merge import (
    check_value_agreement,
    fill_missing_ids,
    merge_action,
    upsert,
)
from prorrata.sources.books import Books, Warehouse
from prorrata.sources.delimited import (
    CONSORTIUM_LAYOUT,
    FileLayout,
    select_quarantined_lines,
)
from prorrata.sources.scratch import materialize, temporary_tables

DETAIL_COLUMNS = ("domicilio", "cuit")


@temporary_tables()
def import_consortia(
    lines: DataFrame, warehouse: Warehouse, layout: FileLayout = CONSORTIUM_LAYOUT
) -> DataFrame:
    """Upsert the registry into `consorcio` and return one log row per loaded name.

    A name is rejected if its lines have conflicting values or it matches multiple existing buildings.
    """
    books = warehouse.books
    parsed = layout.parse(lines).withColumn("name_key", name_key("consorcio"))
    names = materialize(_validate_names(parsed, books))
    valid_names = names.where(col("objection").isNull())

    line_rejection_rules = {
        "MALFORMED": ~col("well_formed"),
        "NO_NAME": col("name_key").isNull(),
    }
    rejected_names = names.select("name_key", "objection").dropna()
    validated = parsed.join(rejected_names, "name_key", "left").withColumn(
        "reason", coalesce(first_matching_label(line_rejection_rules), "objection")
    )
    action = merge_action(col("matched_id").isNotNull()).alias("accion")
    warehouse.publish(
        "import_consortia",
        replace={
            "consorcio": _upsert_consortia(valid_names, books),
            "consortia_log": valid_names.select(
                "name_key", action, "matched_id", *DETAIL_COLUMNS
            ),
            "consortia_quarantine": select_quarantined_lines(validated),
        },
    )
    return warehouse.store.read("consortia_log")


def _validate_names(parsed: DataFrame, books: Books) -> DataFrame:
    named_lines = parsed.where(col("name_key").isNotNull())
    rejection_rules = {"CONFLICT": ~col("agreed"), "AMBIGUOUS_NAME": col("matches") > 1}
    return (
        check_value_agreement(
            named_lines,
            ["name_key"],
            DETAIL_COLUMNS,
            F.min("consorcio").alias("nombre"),
        )
        .join(index_consortia_by_name(books), "name_key", "left")
        .withColumnRenamed("id_consorcio", "matched_id")
        .withColumn("objection", first_matching_label(rejection_rules))
    )


def _upsert_consortia(valid_names: DataFrame, books: Books) -> DataFrame:
    """Upsert buildings, preserving the stored spelling of existing names."""
    existing = books.table("consorcio")
    incoming = valid_names.withColumnRenamed("matched_id", "id")
    used_ids = (
        df.select("id_consorcio")
        for df in (books.consortia, books.units, books.statements)
    )
    new_consortia = fill_missing_ids(
        incoming.where(isnull("id")), "id", ["name_key"], *used_ids
    )
    updated = upsert(existing, incoming.dropna(subset="id").drop("nombre"), "id")
    return updated.union(new_consortia.select(existing.columns))
