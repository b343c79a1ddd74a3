"""Yearly collection reports, pivoted to one column per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, posexplode, trim, upper

from prorrata.accounts.billed import BUILDING_MONTH, get_billed_months
from prorrata.accounts.paid import monthly_collections
from prorrata.functions.calendar import month_index, month_of_year
from prorrata.functions.money import total
from prorrata.operators.series import pivot_months
from prorrata.sources.books import Books
from prorrata.sources.schemas import EXPENSE_TYPES


def monthly_by_department(
    books: Books, year: int, first_month: int = 1, last_month: int = 12
) -> DataFrame:
    """Aggregate monthly collections by department letter, across floors and consortia.

    Departments with no payments are included. Units with a null department share one row of zeros.
    """
    books = books.since(month_index(year, first_month)).through(
        month_index(year, last_month)
    )
    payments = books.payments.withColumn("mes", F.month("fecha"))
    unit_totals = pivot_months(payments, ["id_uf"], "importe", first_month, last_month)
    has_department = col("depto").isNotNull()
    return (
        books.units.join(unit_totals, "id_uf", "left")
        .groupBy(upper(trim("depto")).alias("departamento"))
        .agg(
            *(
                total(month, has_department).alias(month)
                for month in unit_totals.columns[1:]
            )
        )
        .orderBy("departamento")
    )


def collection_by_expense_type(books: Books, year: int) -> DataFrame:
    """Aggregate collections by expense type, counting each payment once per matching charge."""
    books = books.of_period(year)
    monthly_totals = monthly_collections(books).join(
        get_billed_months(books), BUILDING_MONTH
    )
    charge_counts = posexplode(array("ordinary_charges", "extraordinary_charges"))
    weighted_collections = (
        monthly_totals.select("month", "paid", charge_counts.alias("place", "charges"))
        .where(col("charges") > 0)
        .select(
            get(lit([*EXPENSE_TYPES.values()]), "place").alias("tipo_gasto"),
            (col("place") + 1).alias("orden"),
            month_of_year().alias("mes"),
            (col("paid") * col("charges")).alias("counted"),
        )
    )
    return pivot_months(
        weighted_collections, ["tipo_gasto", "orden"], "counted"
    ).orderBy("orden")
