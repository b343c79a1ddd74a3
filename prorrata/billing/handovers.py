"""Unit holder changes. Debt stays with the unit, so it must be settled at handover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null

from prorrata.accounts.paid import with_balance
from prorrata.imports.holders import aggregate_holder_claims, resolve_holder_lines
from prorrata.sources.books import Books


def handovers(holder_lines: DataFrame, books: Books) -> DataFrame:
    """Return units the holder import would reassign, with the old and new holder and balance."""
    agreed_claims = aggregate_holder_claims(
        resolve_holder_lines(holder_lines, books)
    ).where("agreed")
    holder_changes = (
        books.units.join(agreed_claims, "id_uf")
        .where(~equal_null("dni_persona", "dni"))
        .withColumnsRenamed({"dni_persona": "from_dni", "dni": "to_dni"})
        .select("id_uf", "id_consorcio", "nro_uf", "from_dni", "to_dni")
    )
    return with_balance(holder_changes, books)
