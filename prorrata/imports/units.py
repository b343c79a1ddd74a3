"""Import the unit files, upserting by building and unit number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from prorrata.functions.money import parse_percentage
from prorrata.functions.text import first_matching_label, to_natural
from prorrata.imports.references import with_consortium, with_unit
from prorrata.operators.layout import with_columns_once
from prorrata.operators.merge import (
    check_value_agreement,
    fill_missing_ids,
    merge_action,
    upsert,
)
from prorrata.sources.books import Books, Warehouse
from prorrata.sources.delimited import UNIT_LAYOUT, FileLayout, select_quarantined_lines
from prorrata.sources.scratch import materialize, temporary_tables

KEY_COLUMNS = ("id_consorcio", "nro_uf")
DETAIL_COLUMNS = ("piso", "depto", "coeficiente")


def validate_unit_lines(
    lines: DataFrame, books: Books, layout: FileLayout = UNIT_LAYOUT
) -> DataFrame:
    """Parse each data line and set `reason` if it fails row-level validation."""
    parsed_df = with_columns_once(
        layout.parse(lines),
        nro_uf=to_natural("nro_uf"),
        coeficiente=parse_percentage("coeficiente"),
    )
    error_rules = {
        "MALFORMED": ~col("well_formed"),
        "NO_CONSORTIUM": col("id_consorcio").isNull(),
        "BAD_UNIT_NUMBER": col("nro_uf").isNull(),
        "BAD_COEFFICIENT": col("coeficiente").isNull(),
    }
    return with_consortium(parsed_df, books, "consorcio").withColumn(
        "reason", first_matching_label(error_rules)
    )


@temporary_tables()
def import_units(
    lines: DataFrame, warehouse: Warehouse, layout: FileLayout = UNIT_LAYOUT
) -> DataFrame:
    """Upsert the files into `unidad_funcional` and return one log row per loaded unit.

    If a unit's lines conflict, all of them are rejected. Existing units keep their holder.
    """
    books = warehouse.books
    validated_df = materialize(validate_unit_lines(lines, books, layout))
    agreement_df = check_value_agreement(
        validated_df.where(col("reason").isNull()), KEY_COLUMNS, DETAIL_COLUMNS
    )
    units_df = materialize(
        with_unit(agreement_df, books).withColumnRenamed("id_uf", "matched_id")
    )
    valid_df = units_df.where("agreed")

    conflicts_df = units_df.where(~col("agreed")).select(
        *KEY_COLUMNS, lit("CONFLICT").alias("objection")
    )
    flagged_df = validated_df.join(conflicts_df, [*KEY_COLUMNS], "left").withColumn(
        "reason", coalesce("reason", "objection")
    )
    action = merge_action(col("matched_id").isNotNull()).alias("accion")
    warehouse.publish(
        "import_units",
        replace={
            "unidad_funcional": _upsert_units(valid_df, books),
            "units_log": valid_df.select(
                *KEY_COLUMNS, action, "matched_id", *DETAIL_COLUMNS
            ),
            "units_quarantine": select_quarantined_lines(flagged_df),
        },
    )
    return warehouse.store.read("units_log")


def _upsert_units(valid_df: DataFrame, books: Books) -> DataFrame:
    changes_df = valid_df.withColumnRenamed("matched_id", "id")
    # Allocating ids scans the unit ids in payments, so skip it when there are no new units.
    if not changes_df.where(isnull("id")).isEmpty():
        used_ids = (df.select("id_uf") for df in (books.units, books.payments))
        changes_df = fill_missing_ids(changes_df, "id", KEY_COLUMNS, *used_ids)
    return upsert(books.table("unidad_funcional"), changes_df, "id")
