"""Debt concentration and consortium exposure through shared unit holders."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, countDistinct, lit, try_divide

from prorrata.accounts.billed import (
    get_units_with_known_holder,
    aggregate_statement_charges,
)
from prorrata.accounts.paid import aggregate_payments_by_consortium, with_balance
from prorrata.functions.money import round_to_cents_or_zero, total
from prorrata.operators.graph import nearest_sources
from prorrata.operators.joins import lookup_join
from prorrata.operators.ranking import rank_distinct_values
from prorrata.sources.books import Books
from prorrata.sources.scratch import materialize

# A consortium has a shortfall if it has collected less than this fraction of its charges.
MIN_COLLECTION_RATE = Decimal("0.95")


def holder_exposure(books: Books) -> DataFrame:
    """Rank holders by outstanding debt. Credit on one unit does not offset debt on another."""
    balance = col("balance")
    holders = materialize(
        with_balance(get_units_with_known_holder(books), books)
        .groupBy("dni")
        .agg(
            count("*").alias("units"),
            countDistinct("id_consorcio").alias("consortia"),
            total(balance).alias("balance"),
            total(balance, balance > 0).alias("owed"),
        )
    )
    cumulative_share = try_divide(
        col("sum_through").cast("double"), col("group_sum").cast("double")
    )
    return lookup_join(
        holders, rank_distinct_values(holders, [], "owed"), "owed"
    ).select(
        *holders.columns,
        col("rank").alias("debt_rank"),
        cumulative_share.alias("cumulative_share"),
    )


def find_shortfall_buildings(books: Books) -> DataFrame:
    """Return the ids of consortia whose collection rate is below `MIN_COLLECTION_RATE`."""
    charge_totals = (
        aggregate_statement_charges(books)
        .groupBy("id_consorcio")
        .agg(total("charged").alias("charged"))
    )
    threshold = col("charged") * lit(MIN_COLLECTION_RATE)
    return (
        books.consortia.join(charge_totals, "id_consorcio")
        .join(aggregate_payments_by_consortium(books), "id_consorcio", "left")
        .where((threshold > 0) & (round_to_cents_or_zero("paid") < threshold))
        .select("id_consorcio")
    )


def hops_to_shortfall(books: Books) -> DataFrame:
    """Count hops via shared holders from each consortium to the nearest one with a shortfall."""
    consortia = books.consortia.select("id_consorcio")
    holdings = books.units.join(consortia, "id_consorcio").select(
        "id_consorcio", "dni_persona"
    )
    nearest_shortfalls = nearest_sources(
        holdings.dropna().toDF("node", "hub"),
        find_shortfall_buildings(books).toDF("node"),
    )
    distances = nearest_shortfalls.select("node", "hops", "source").toDF(
        "id_consorcio", "hops", "nearest_short"
    )
    return consortia.join(distances, "id_consorcio", "left")
