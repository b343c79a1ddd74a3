"""Nested XML export of the payment interval report, with each unit's full payment history.

Long histories are split across multiple elements with the same attributes, one per chunk
(`piece`), so no single row or task holds an entire history. The files, concatenated in name
order, form the complete output.

The uncompressed output is about 100 times the size of the tables, so large reports are
written as ``.xml.gz`` files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    datediff,
    desc,
    flatten,
    lit,
    month,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    year,
    zeroifnull,
)

from prorrata.functions import integer_divide
from prorrata.reports.intervals import (
    SPAN_COLUMNS,
    UNIT_DETAIL_COLUMNS,
    UNIT_METRIC_COLUMNS,
)
from prorrata.sources.xml import (
    BODY,
    partition_into_documents,
    write_documents,
    write_empty_xml,
    xml_attributes,
    xml_escape,
)

# XML element names, from outermost to innermost.
XML_ROOT = "AnalisisIntervalosPagos"
XML_UNIT = "AnalisisPagos"
XML_HISTORY = "HistorialPagos"
XML_PAYMENT = "Pago"

# Roughly 1 GB of uncompressed XML.
MOST_PAYMENTS_UNCOMPRESSED = 5_000_000


def build_history_elements(spans: DataFrame) -> DataFrame:
    """Return one row per unit XML element, with the `spans` of one chunk and control totals."""
    row_count = integer_divide(col("last") - col("first"), col("step")) + 1
    gap_days = zeroifnull(datediff("fecha", "previous_day"))
    delay_days = zeroifnull(datediff("fecha", "vencimiento"))
    return (
        spans.groupBy("id_uf", "piece", *UNIT_DETAIL_COLUMNS, *UNIT_METRIC_COLUMNS)
        .agg(
            collect_list(struct(*SPAN_COLUMNS)).alias("spans"),
            F.sum(row_count).alias("pago_elements"),
            F.min("fecha").alias("first_date"),
            F.max("fecha").alias("last_date"),
            F.sum(row_count * delay_days).alias("delay_sum"),
            F.sum(when(col("first") == col("day_start"), gap_days).otherwise(0)).alias(
                "gap_sum"
            ),
        )
        .fillna(0, UNIT_METRIC_COLUMNS)
    )


def write_history_xml(elements: DataFrame, folder: str) -> None:
    """Write the output of `build_history_elements` as XML, by descending mean payment interval."""
    (payment_count,) = elements.agg(F.sum("pago_elements")).first()
    if not payment_count:
        write_empty_xml(elements, XML_ROOT, folder)
        return
    unit_attributes = xml_attributes(
        DNI="dni",
        Nombre=xml_escape("propietario"),
        Consorcio=xml_escape("consorcio"),
        Departamento=xml_escape("departamento"),
        NroUF="nro_uf",
        TotalPagos="total_pagos_uf",
        PromedioDiasEntrePagos="promedio_dias_entre_pagos_uf",
        PromedioDiasDemora="promedio_dias_demora_uf",
    )
    body_spans = when(col("section") == BODY, _to_consecutive_spans(col("spans")))
    spans = (
        partition_into_documents(
            elements, (desc("promedio_dias_entre_pagos_uf"), "id_uf", "piece")
        )
        .select("section", unit_attributes.alias("unit"), body_spans.alias("spans"))
        .withColumn("last_place", size("spans") - 1)
        .select(
            "section",
            "unit",
            "last_place",
            posexplode_outer("spans").alias("place", "span"),
        )
    )
    opening_tags = concat(lit(f"<{XML_UNIT}"), "unit", lit(f"><{XML_HISTORY}>\n"))
    markup = concat_ws(
        "",
        when(col("place") == 0, opening_tags),
        _payments(col("span")),
        when(col("place") == col("last_place"), f"\n</{XML_HISTORY}></{XML_UNIT}>"),
    )
    write_documents(
        spans, markup, XML_ROOT, folder, payment_count > MOST_PAYMENTS_UNCOMPRESSED
    )


def summarize_history(elements: DataFrame) -> DataFrame:
    """Summarize what `write_history_xml` writes, with one row per unit."""
    return elements.groupBy(
        "id_uf",
        "dni",
        col("propietario").alias("nombre"),
        col("total_pagos_uf").alias("total_pagos"),
        col("promedio_dias_entre_pagos_uf").alias("promedio_dias_entre_pagos"),
        col("promedio_dias_demora_uf").alias("promedio_dias_demora"),
    ).agg(
        F.sum("pago_elements").alias("pago_elements"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("delay_sum").alias("delay_sum"),
    )


def _to_consecutive_spans(spans: Column) -> Column:
    """Expand spans with a step greater than 1 into single-row spans and sort the result."""

    def expand_span(span: Column) -> Column:
        def to_single_row_span(number: Column) -> Column:
            return span.withField("first", number).withField("last", number)

        single_row_spans = transform(
            sequence(span.first, span.last, span.step), to_single_row_span
        )
        return when(span.step > 1, single_row_spans).otherwise(array(span))

    return sort_array(flatten(transform(spans, expand_span)))


def _payments(span: Column) -> Column:
    """Render a consecutive span as payment elements. After the first, only `OrdenPago` differs."""

    def build_element_prefix(previous_date: Column) -> Column:
        attributes = xml_attributes(
            Anio=year(span.fecha),
            Mes=month(span.fecha),
            Vencimiento=span.vencimiento,
            FechaPagoAnterior=previous_date,
            FechaPagoActual=span.fecha,
            DiasEntrePagos=zeroifnull(datediff(span.fecha, previous_date)),
            DiasDemoraVencimiento=zeroifnull(datediff(span.fecha, span.vencimiento)),
        )
        return concat(lit(f"<{XML_PAYMENT}"), attributes, lit(' OrdenPago="'))

    previous_date = when(span.first == span.day_start, span.previous_day).otherwise(
        span.fecha
    )
    payment_numbers = sequence(span.first, span.last).cast("array<string>")
    separator = concat(lit('"/>\n'), build_element_prefix(span.fecha))
    joined = call_function("array_join", payment_numbers, separator)
    return concat(build_element_prefix(previous_date), joined, lit('"/>'))
