"""Resolve file references to stored buildings, units and people. Ambiguous names do not match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from prorrata.functions import ColumnOrName
from prorrata.functions.text import name_key, trim_to_null
from prorrata.operators.joins import lookup_join
from prorrata.sources.books import Books


def index_consortia_by_name(books: Books) -> DataFrame:
    """Return the building count (`matches`) and lowest `id_consorcio` for each `name_key`."""
    keyed_df = books.consortia.withColumn("name_key", name_key("nombre"))
    return _count_matches(keyed_df, "name_key", "id_consorcio")


def with_consortium(df: DataFrame, books: Books, name_col: ColumnOrName) -> DataFrame:
    """Add `id_consorcio` by building name, or null if there is no unique match."""
    keyed_df = df.withColumn("name_key", name_key(name_col))
    return lookup_join(
        keyed_df, _filter_unique_matches(index_consortia_by_name(books)), "name_key"
    ).drop("name_key")


def with_unit(df: DataFrame, books: Books) -> DataFrame:
    """Add the lowest `id_uf` matching `id_consorcio` and `nro_uf`, or null if there is no match."""
    join_keys = ["id_consorcio", "nro_uf"]
    return lookup_join(
        df,
        books.units.groupBy(*join_keys).agg(F.min("id_uf").alias("id_uf")),
        join_keys,
    )


def with_account_holder(df: DataFrame, books: Books) -> DataFrame:
    """Add the account holder's `dni` by `bank_key`, or null if there is no unique match."""
    return lookup_join(
        df,
        _filter_unique_matches(
            _count_matches(get_bank_accounts(books), "bank_key", "dni")
        ),
        "bank_key",
    )


def get_unique_units_by_bank_key(books: Books) -> DataFrame:
    """Return the `id_uf` for each `bank_key` whose holders have exactly one unit in total."""
    return _filter_unique_matches(
        _count_matches(get_units_with_bank_key(books), "bank_key", "id_uf")
    )


def get_units_with_bank_key(books: Books) -> DataFrame:
    """Join units to their holder's `bank_key`, excluding units without one."""
    return get_bank_accounts(books).join(books.units, col("dni") == col("dni_persona"))


def get_bank_accounts(books: Books) -> DataFrame:
    """Return the `dni` and trimmed `bank_key` of each person with a bank key."""
    return books.people.select(
        "dni", trim_to_null("cvu_o_cbu").alias("bank_key")
    ).dropna()


def _count_matches(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    return df.groupBy(key_col).agg(
        count("*").alias("matches"), F.min(id_col).alias(id_col)
    )


def _filter_unique_matches(match_counts_df: DataFrame) -> DataFrame:
    return match_counts_df.where(col("matches") == 1).drop("matches")
