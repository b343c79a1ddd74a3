"""Pseudonymized table exports that remain joinable, and a human-readable masked unit directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from prorrata.functions.masking import mask, salted_hash
from prorrata.sources import filesystem
from prorrata.sources.books import Books
from prorrata.sources.schemas import TABLE_SCHEMAS
from prorrata.sources.store import Store

EXPORT_NAME = "pseudonymized_export"


@dataclass(frozen=True)
class PrivacyPolicy:
    """The columns to hash and to drop when exporting a table."""

    hashed: Sequence[str]
    dropped: Sequence[str] = ()


DEFAULT_PRIVACY_POLICIES = {
    "persona": PrivacyPolicy(
        ("dni", "email", "nro_telefono", "cvu_o_cbu"), ("nombre", "apellido")
    ),
    "unidad_funcional": PrivacyPolicy(("dni_persona",)),
    "consorcio": PrivacyPolicy(("cuit", "domicilio")),
    "gasto": PrivacyPolicy(("importe",)),
}


def pseudonymize(df: DataFrame, policy: PrivacyPolicy, salt: str) -> DataFrame:
    """Hash and drop the columns listed in `policy`.

    Unknown columns raise ValueError so that a misspelled name cannot leak sensitive data.
    """
    unknown_columns = {*policy.hashed, *policy.dropped} - {*df.columns}
    if unknown_columns:
        raise ValueError(f"cannot protect unknown columns {sorted(unknown_columns)}")
    if not salt:
        raise ValueError("the salt must not be empty")
    hashed_columns = {name: salted_hash(name, salt) for name in policy.hashed}
    return df.withColumns(hashed_columns).drop(*policy.dropped)


def export_pseudonymized(
    books: Books, store: Store, salt: str, policies: Mapping[str, PrivacyPolicy]
) -> None:
    """Publish the pseudonymized tables together, hashing values consistently across tables.

    Raises ValueError if the output folder contains source tables, which the export would replace.
    """
    for name in TABLE_SCHEMAS:
        has_source_table = name in store and not store.note(EXPORT_NAME)
        if has_source_table or filesystem.exists(
            store.spark, f"{store.folder}/{name}.parquet"
        ):
            raise ValueError(
                f"{store.folder} holds the table {name}; export to another folder"
            )
    tables = {
        name: pseudonymize(books.table(name), policy, salt)
        for name, policy in policies.items()
    }
    store.note_with(EXPORT_NAME, EXPORT_NAME, True)
    store.publish(EXPORT_NAME, replace=tables)


def summarize_exported_people(store: Store) -> DataFrame:
    """Return each exported person with their count of exported units, joined on hashed DNI."""
    unit_counts = (
        store.read("unidad_funcional").groupBy(col("dni_persona").alias("dni")).count()
    )
    return (
        store.read("persona")
        .join(unit_counts, "dni", "left")
        .select(
            col("dni").alias("dni_hash"),
            col("email").alias("email_hash"),
            col("nro_telefono").alias("phone_hash"),
            col("cvu_o_cbu").alias("account_hash"),
            "id_tipo_persona",
            zeroifnull("count").alias("units_held"),
        )
    )


def build_masked_directory(books: Books) -> DataFrame:
    """Return every unit with its holder and consortium details masked."""
    return (
        books.units.join(books.people, col("dni_persona") == col("dni"), "left")
        .join(books.consortia, "id_consorcio", "left")
        .select(
            "id_uf",
            "id_consorcio",
            "nro_uf",
            mask("dni", keep_last=3).alias("dni"),
            mask("email", keep_first=1).alias("email"),
            mask("nro_telefono", keep_last=3).alias("nro_telefono"),
            mask("cvu_o_cbu", keep_last=3).alias("cvu_o_cbu"),
            mask("cuit", keep_last=3).alias("cuit"),
            mask("domicilio", keep_first=1).alias("domicilio"),
        )
    )
