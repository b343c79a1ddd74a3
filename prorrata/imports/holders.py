"""Import holder files, which map a person's bank key to a unit in a building."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from prorrata.functions.text import first_matching_label, to_natural
from prorrata.imports.references import with_account_holder, with_consortium, with_unit
from prorrata.operators.joins import lookup_join
from prorrata.operators.merge import check_value_agreement, upsert
from prorrata.sources.books import Books, Warehouse
from prorrata.sources.delimited import (
    HOLDER_LAYOUT,
    LINE_COLUMNS,
    FileLayout,
    select_quarantined_lines,
)
from prorrata.sources.scratch import materialize, temporary_tables

LINKED, CONFLICT = "LINKED", "CONFLICT"
# Rejection reasons that a later import of buildings, units or people can resolve.
RETRYABLE_REASONS = ("NO_UNIT", "NO_PERSON")


def resolve_holder_lines(
    lines: DataFrame, books: Books, layout: FileLayout = HOLDER_LAYOUT
) -> DataFrame:
    """Look up each data line's `id_uf` and, if the unit exists, the `dni` for its bank key."""
    parsed = layout.parse(lines).withColumn("nro_uf", to_natural("nro_uf"))
    lines_with_units = with_unit(with_consortium(parsed, books, "consorcio"), books)
    return with_account_holder(lines_with_units, books).select(
        *LINE_COLUMNS,
        "well_formed",
        "id_uf",
        when(col("id_uf").isNotNull(), col("dni")).alias("dni"),
    )


def aggregate_holder_claims(resolved: DataFrame) -> DataFrame:
    """Return the `dni` for each `id_uf`, with an `agreed` flag that is false if its lines conflict."""
    return check_value_agreement(
        resolved.where(col("dni").isNotNull()), ["id_uf"], ["dni"]
    )


@temporary_tables()
def import_unit_holders(
    lines: DataFrame, warehouse: Warehouse, layout: FileLayout = HOLDER_LAYOUT
) -> DataFrame:
    """Update the holders in `unidad_funcional` and return every line's status.

    A unit with conflicting holders in the input keeps its existing holder.
    """
    resolved = materialize(resolve_holder_lines(lines, warehouse.books, layout))
    claims = aggregate_holder_claims(resolved)
    validated = _with_rejection_reason(resolved, claims)
    warehouse.publish(
        "import_unit_holders",
        replace={
            "unidad_funcional": _upsert_holders(warehouse.books, claims),
            "holders_log": _build_status_log(validated),
            "holders_quarantine": select_quarantined_lines(validated),
        },
    )
    return warehouse.store.read("holders_log")


@temporary_tables()
def retry_unit_holders(
    warehouse: Warehouse, layout: FileLayout = HOLDER_LAYOUT
) -> DataFrame:
    """Reprocess retryable quarantined lines and return their `first_status` and new `status`.

    Conflict detection includes previously accepted lines, but their links are never reverted.
    """
    books, store = warehouse.books, warehouse.store
    quarantine = store.read("holders_quarantine")
    log = store.read("holders_log")
    retryable = quarantine.where(col("reason").isin(*RETRYABLE_REASONS))
    resolved = materialize(
        resolve_holder_lines(retryable, books, replace(layout, first_row=1))
    )
    retained_log = log.where(~col("status").isin(*RETRYABLE_REASONS))
    claims = aggregate_holder_claims(
        resolved.unionByName(retained_log, allowMissingColumns=True)
    )
    validated = materialize(_with_rejection_reason(resolved, claims))

    retry_log = _build_status_log(validated)
    non_retryable = quarantine.where(~col("reason").isin(*RETRYABLE_REASONS))
    first_status = retryable.select("id_linea", col("reason").alias("first_status"))
    warehouse.publish(
        "retry_unit_holders",
        replace={
            "unidad_funcional": _upsert_holders(
                books, aggregate_holder_claims(validated.where("reason IS NULL"))
            ),
            "holders_log": retained_log.unionByName(retry_log),
            "holders_retry_log": retry_log.join(first_status, "id_linea"),
            "holders_quarantine": non_retryable.union(
                select_quarantined_lines(validated)
            ),
        },
    )
    return store.read("holders_retry_log")


def _with_rejection_reason(resolved: DataFrame, claims: DataFrame) -> DataFrame:
    rejection_rules = {
        "MALFORMED": ~col("well_formed"),
        "NO_UNIT": col("id_uf").isNull(),
        "NO_PERSON": col("dni").isNull(),
        CONFLICT: ~col("agreed"),
    }
    conflicts = claims.where(~col("agreed")).drop("dni")
    return lookup_join(resolved, conflicts, "id_uf").withColumn(
        "reason", first_matching_label(rejection_rules)
    )


def _upsert_holders(books: Books, claims: DataFrame) -> DataFrame:
    holders = claims.where("agreed").select("id_uf", "dni").toDF("id", "dni_persona")
    return upsert(books.table("unidad_funcional"), holders, "id")


def _build_status_log(validated: DataFrame) -> DataFrame:
    status = coalesce("reason", lit(LINKED)).alias("status")
    return validated.select("id_linea", status, "id_uf", "dni")
