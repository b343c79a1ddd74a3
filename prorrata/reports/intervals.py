"""Payment interval report: days between payments of ordinary charges and days past due, per unit.

The report has one row per payment and ordinary charge in the same month, numbered per unit by
date, payment and charge. The output is large and can be heavily skewed toward one unit. However,
rows for the same unit and day differ only in row number and, if the month's statements have
different due dates, in due date. All computation therefore runs on spans, which encode the row
numbers from `first` to `last` in increments of `step`. Spans are exploded into rows only after
the final shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    min_by,
    month,
    nullifzero,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
    year,
    zeroifnull,
)

from prorrata.accounts.billed import BUILDING_MONTH, is_ordinary_charge
from prorrata.accounts.paid import aggregate_payments_by_unit
from prorrata.functions import integer_divide
from prorrata.functions.calendar import month_of
from prorrata.functions.text import concat_with_space
from prorrata.operators.joins import lookup_join
from prorrata.operators.merge import check_value_agreement
from prorrata.sources.books import Books

UNIT_DETAIL_COLUMNS = ("dni", "propietario", "consorcio", "departamento", "nro_uf")
UNIT_METRIC_COLUMNS = (
    "total_pagos_uf",
    "promedio_dias_entre_pagos_uf",
    "promedio_dias_demora_uf",
)
SPAN_COLUMNS = (
    "first",
    "last",
    "step",
    "fecha",
    "vencimiento",
    "day_start",
    "previous_day",
)

ROWS_PER_PIECE = 500
# Sorting gives each task the same number of spans, so cap the rows per span to avoid skew.
ROWS_PER_SORTED_SPAN = 16


def build_interval_spans(books: Books, only_with_interval: bool = True) -> DataFrame:
    """Build the report as spans, each within one chunk (`piece`) of its unit's history.

    A unit's first row has no interval. It is omitted by default and always excluded from the means.
    """
    daily_ranges = _compute_daily_row_ranges(books).join(
        _join_unit_details(books), "id_uf"
    )
    has_mixed_due_dates = isnotnull("position")
    spans = daily_ranges.select(
        "*", posexplode_outer("dues").alias("position", "due")
    ).withColumns(
        {
            "first": col("day_start") + zeroifnull("position"),
            "step": when(has_mixed_due_dates, col("charges")).otherwise(1),
            "vencimiento": when(has_mixed_due_dates, col("due")).otherwise(
                col("opening_due")
            ),
        }
    )
    if only_with_interval:
        first = col("first")
        spans = spans.withColumn(
            "first", when(first > 1, first).otherwise(first + col("step"))
        )
    spans = spans.select(
        "id_uf", *UNIT_DETAIL_COLUMNS, *UNIT_METRIC_COLUMNS, *SPAN_COLUMNS
    )
    return _cut(spans, ROWS_PER_PIECE)


def interval_rows(spans: DataFrame) -> DataFrame:
    """Explode spans into report rows, ordered by consortium name, unit number and payment date."""
    sorted_spans = _cut(spans, ROWS_PER_SORTED_SPAN).orderBy(
        "consorcio", "nro_uf", "fecha", "id_uf", "first"
    )
    rows = sorted_spans.withColumn(
        "orden_pago", explode(sequence("first", "last", "step"))
    )
    is_first_of_day = col("orden_pago") == col("day_start")
    previous_date = when(is_first_of_day, col("previous_day")).otherwise(col("fecha"))
    return rows.select(
        "id_uf",
        "orden_pago",
        *UNIT_DETAIL_COLUMNS,
        year("fecha").alias("anio"),
        month("fecha").alias("mes"),
        "vencimiento",
        previous_date.alias("pago_anterior"),
        col("fecha").alias("pago_actual"),
        datediff("fecha", previous_date).alias("dias_entre_pagos"),
        datediff("fecha", "vencimiento").alias("dias_demora"),
        *UNIT_METRIC_COLUMNS,
    )


def _join_unit_details(books: Books) -> DataFrame:
    people = books.people.select(
        "dni", concat_with_space("nombre", "apellido").alias("propietario")
    )
    consortia = books.consortia.select("id_consorcio", col("nombre").alias("consorcio"))
    return (
        books.units.join(people, col("dni_persona") == col("dni"))
        .join(consortia, "id_consorcio")
        .withColumn("departamento", concat_with_space("piso", "depto"))
        .select("id_uf", *UNIT_DETAIL_COLUMNS)
    )


def _compute_daily_row_ranges(books: Books) -> DataFrame:
    """Compute the row number range (`day_start` to `last`) per unit and day, plus unit metrics."""
    monthly_charges = (
        books.charges.where(is_ordinary_charge())
        .join(books.statements, "id_expensa")
        .groupBy(*BUILDING_MONTH)
        .agg(
            F.count("*").alias("charges"),
            F.count("first_due").alias("dated_charges"),
            F.sum(unix_date("first_due")).alias("due_days"),
            min_by("first_due", "id").alias("opening_due"),
        )
        .join(_find_months_with_mixed_due_dates(books), BUILDING_MONTH, "left")
    )
    date_window = Window.partitionBy("id_uf").orderBy("fecha")
    unit_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    payment_count = col("payments")
    dated_charge_count = col("dated_charges")
    row_count = payment_count * col("charges")
    daily_payments = aggregate_payments_by_unit(
        books, month=month_of("fecha"), fecha=col("fecha")
    )
    payments_with_consortium = daily_payments.join(
        books.units.select("id_uf", "id_consorcio"), "id_uf"
    )
    daily_ranges = lookup_join(
        payments_with_consortium, monthly_charges, BUILDING_MONTH, "inner"
    ).withColumns(
        {
            "last": F.sum(row_count).over(date_window),
            "previous_day": lag("fecha").over(date_window),
        }
    )

    def truncated_mean(amount: Column, count: Column) -> Column:
        divisor = nullifzero(F.sum(count).over(unit_window))
        return integer_divide(F.sum(amount).over(unit_window), divisor).cast("int")

    is_first_day = col("previous_day").isNull()
    first_row_delay = when(is_first_day, datediff("fecha", "opening_due"))
    total_delay = payment_count * (
        dated_charge_count * unix_date("fecha") - col("due_days")
    )
    return daily_ranges.withColumns(
        {
            "day_start": col("last") - row_count + 1,
            "total_pagos_uf": F.sum(row_count).over(unit_window),
            "promedio_dias_entre_pagos_uf": truncated_mean(
                zeroifnull(datediff("fecha", "previous_day")),
                row_count - is_first_day.cast("int"),
            ),
            "promedio_dias_demora_uf": truncated_mean(
                total_delay - zeroifnull(first_row_delay),
                payment_count * dated_charge_count
                - first_row_delay.isNotNull().cast("int"),
            ),
        }
    )


def _find_months_with_mixed_due_dates(books: Books) -> DataFrame:
    """Return months whose statements differ in `first_due`, with `dues` ordered by charge ID."""
    due_date_checks = check_value_agreement(
        books.statements, BUILDING_MONTH, ["first_due"]
    )
    mixed_due_statements = lookup_join(
        books.statements, due_date_checks.where(~col("agreed")), BUILDING_MONTH, "semi"
    )
    charges = books.charges.where(is_ordinary_charge()).join(
        mixed_due_statements, "id_expensa"
    )
    sorted_charges = sort_array(collect_list(struct("id", "first_due")))
    return charges.groupBy(*BUILDING_MONTH).agg(
        sorted_charges["first_due"].alias("dues")
    )


def _cut(spans: DataFrame, size: int) -> DataFrame:
    """Split spans at row numbers that are multiples of `size`, adding the chunk index `piece`."""
    first = col("first")
    last = col("last")
    step = col("step")
    stride = greatest(step, lit(size))
    chunk_start = col("piece") * size + 1
    clipped_bounds = {
        "first": greatest(first, chunk_start + pmod(first - chunk_start, step)),
        "last": least(last, chunk_start + size - 1),
    }
    return (
        spans.where(first <= last)
        .withColumn("piece", explode(sequence(first, last + stride - 1, stride)))
        .withColumn("piece", integer_divide(col("piece") - 1, size))
        .withColumns(clipped_bounds)
        .where(first <= last)
    )
