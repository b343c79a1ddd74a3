"""Statement totals, per-unit allocations and billing notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from prorrata.accounts import billed
from prorrata.functions import integer_divide
from prorrata.functions.money import (
    CENT,
    EXACT_SHARE_TYPE,
    round_to_cents,
    exact_share,
    round_to_cents_or_zero,
    total,
)
from prorrata.operators.joins import lookup_join
from prorrata.operators.layout import repartition_for_fanout
from prorrata.operators.ordered import group_sum, with_window_measures, row_number
from prorrata.sources.books import Books
from prorrata.sources.schemas import CATEGORIES, EXPENSE_TYPES
from prorrata.sources.scratch import materialize


def statement_totals(books: Books) -> DataFrame:
    """Return totals for each statement that has charges, with one column per ordinary category."""
    category = col("category")
    is_ordinary = billed.is_ordinary_charge()
    category_cols = {name.upper(): column for name, column in CATEGORIES.items()}
    is_uncategorised = category.isNull() | ~category.isin(*category_cols)
    charge_totals = (
        books.charges.withColumn(
            "category", when(is_ordinary, billed.charge_category())
        )
        .groupBy("id_expensa")
        .agg(
            *(
                total("importe", category == name).alias(column)
                for name, column in category_cols.items()
            ),
            total("importe", is_ordinary & is_uncategorised).alias("other_ordinary"),
            total("importe", billed.is_extraordinary_charge()).alias("extraordinary"),
            count("*").alias("charges"),
            total("importe").alias("total"),
        )
    )
    statements = books.statements.select("id_expensa", "id_consorcio", "anio", "mes")
    return statements.join(charge_totals, "id_expensa")


def monthly_statement(books: Books, year: int, month: int) -> DataFrame:
    """Compute each unit's exact share of the month's ordinary and extraordinary charges."""
    ordinary = exact_share("ordinary")
    extraordinary = exact_share("extraordinary")
    return billed.compute_unit_dues(books.of_period(year, month)).select(
        "id_uf",
        "id_consorcio",
        "nro_uf",
        "dni_persona",
        "coeficiente",
        col("ordinary").alias("ordinary_total"),
        col("extraordinary").alias("extraordinary_total"),
        ordinary.alias("ordinary_share"),
        extraordinary.alias("extraordinary_share"),
        (ordinary + extraordinary).cast(EXACT_SHARE_TYPE).alias("monto_uf"),
    )


def allocation_to_cents(books: Books) -> DataFrame:
    """Allocate each statement's full total in whole cents using the largest remainder method.

    A unit's integer weight is its coefficient times 100. Each weight point first gets the same
    number of whole cents, leaving a small residual that is allocated with integer arithmetic.
    """
    weight = col("points")
    total_weight = col("all_points")
    eligible_units = books.units.where(col("coeficiente") > 0).withColumn(
        "points", (col("coeficiente") * 100).cast("bigint")
    )
    weight_totals = eligible_units.groupBy("id_consorcio").agg(
        F.sum(weight).alias("all_points")
    )
    owed_cents = F.abs(round_to_cents_or_zero("charged")) * 100
    statements = (
        billed.get_statements_with_charges(books)
        .join(weight_totals, "id_consorcio")
        .withColumn("rest", (owed_cents % total_weight).cast("bigint"))
        .withColumn(
            "per_point",
            round_to_cents((owed_cents - col("rest")) / (total_weight * 100)),
        )
    )
    weighted_residual = col("rest") * weight
    remainder = weighted_residual % total_weight
    shares = eligible_units.join(
        repartition_for_fanout(statements), "id_consorcio"
    ).select(
        "id_expensa", "id_uf", "points", "all_points", "rest", "per_point", "charged"
    )
    ranked = with_window_measures(
        materialize(shares).withColumn("claim", -remainder),
        ["id_expensa"],
        ["claim", "id_uf"],
        place=row_number(),
        all_lost=group_sum(remainder.cast("decimal(19,0)")),
    )
    extra_cent = col("place").cast("decimal(18,0)") * total_weight <= col("all_lost")
    residual_cents = integer_divide(weighted_residual, total_weight) + extra_cent.cast(
        "int"
    )
    abs_amount = col("per_point") * weight + residual_cents * lit(CENT)
    amount = round_to_cents(when(col("charged") < 0, -abs_amount).otherwise(abs_amount))
    return ranked.select(
        "id_expensa", "id_uf", amount.alias("amount"), extra_cent.alias("extra_cent")
    )


def statement_notices(books: Books, year: int, month: int) -> DataFrame:
    """Build a JSON notice per building and holder with the month's charges and the holder's dues.

    Each notice is a single value, so the two collected arrays are bounded by the notice's size.
    """
    books = books.of_period(year, month)
    expense_type = get(lit([*EXPENSE_TYPES.values()]), "id_tipo_gasto").alias("type")
    charge = struct("id", "concepto", expense_type, "id_tipo_gasto", "importe")
    charges = (
        books.charges.join(books.statements, "id_expensa")
        .groupBy("id_consorcio")
        .agg(sort_array(collect_list(charge)).alias("charge_list"))
    )
    holders = (
        billed.compute_unit_dues(books)
        .join(books.people, col("dni_persona") == col("dni"))
        .groupBy(
            "id_consorcio",
            "dni",
            "email",
            "charges",
            col("first_due").alias("due_date"),
        )
        .agg(
            count("*").alias("units"),
            total("due").alias("total_due"),
            sort_array(collect_list(struct("id_uf", "nro_uf", "due"))).alias(
                "unit_list"
            ),
        )
    )
    notice = struct(
        lit(f"{year}-{month:02d}").alias("period"),
        "id_consorcio",
        "dni",
        "due_date",
        "total_due",
        coalesce("charge_list", array()).alias("charges"),
        col("unit_list").alias("units"),
    )
    return lookup_join(holders, charges, "id_consorcio").select(
        "id_consorcio",
        "dni",
        "email",
        "units",
        "total_due",
        col("charges").alias("charge_lines"),
        "due_date",
        to_json(notice, {"ignoreNullFields": "false"}).alias("notice"),
    )
