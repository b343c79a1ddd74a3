"""Top debtor reports ranked by late fee, with dollar conversion and XML export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, to_xml

from prorrata.accounts.billed import (
    BUILDING_MONTH,
    get_statements_with_charges,
    get_units_with_known_holder,
)
from prorrata.accounts.paid import aggregate_unit_payments_with_consortium
from prorrata.accounts.rates import get_daily_rates
from prorrata.billing.arrears import arrears_by_unit_month
from prorrata.functions.calendar import month_of
from prorrata.functions.money import (
    EXACT_FEE_TYPE,
    round_to_cents,
    divide_to_cents,
    exact_share,
    late_fee,
    round_to_cents_or_zero,
)
from prorrata.functions.text import concat_with_space
from prorrata.operators.joins import lookup_join
from prorrata.operators.ranking import top_k
from prorrata.sources.books import Books
from prorrata.sources.scratch import materialize
from prorrata.sources.xml import write_empty_xml, write_xml, xml_decimal, xml_text

NUM_TOP_DEBTORS = 3
AMOUNT_COLUMNS = ("pendiente_expensa", "morosidad_calculada", "total_pendiente")
CONTACT_COLUMNS = ("dni", "nombre", "apellido", "email", "nro_telefono")

# XML root tag, row tag and column-to-attribute mapping.
XML_ROOT, XML_ELEMENT = "TopMorosos", "Moroso"
XML_ATTRIBUTES = {
    "uf": "UF",
    "dni": "DNI",
    "nombre_completo": "NombreCompleto",
    "email": "Email",
    "telefono": "Telefono",
    "pendiente_expensa": "PendienteExpensa",
    "morosidad": "Morosidad",
    "total_pendiente": "TotalPendiente",
    "anio": "Anio",
    "mes": "Mes",
}


def compute_statement_debts(books: Books) -> DataFrame:
    """Compute the unrounded `share` and late fee per unit and statement.

    Only units with a known holder and statements with charges are included. Each statement is
    compared with the unit's total payments across all months in `books`, counting each payment
    once per statement in its month. Filter `books` to one month to evaluate it in isolation.
    """
    statements = get_statements_with_charges(books).select(
        *books.statements.columns, "charged"
    )
    statements = materialize(statements)
    units = get_units_with_known_holder(books)
    statement_counts = statements.groupBy(BUILDING_MONTH).agg(count("*").alias("times"))
    payment_totals = (
        lookup_join(
            aggregate_unit_payments_with_consortium(books, month=month_of("fecha")),
            statement_counts,
            BUILDING_MONTH,
            "inner",
        )
        .groupBy("id_uf")
        .agg(
            F.sum(col("paid") * col("times")).alias("paid"),
            F.min("first_paid").alias("first_paid"),
            F.max("last_paid").alias("last_paid"),
        )
    )
    return (
        units.join(payment_totals, "id_uf", "left")
        .withColumn("paid", round_to_cents_or_zero("paid"))
        .join(statements, "id_consorcio")
        .withColumn("share", exact_share("charged"))
        .withColumn("morosidad_calculada", late_fee("share", "paid"))
    )


def top_debtors(books: Books) -> DataFrame:
    """Return the three largest late fees with each debtor's contact details."""
    return (
        _select_top_debts(books, per=[])
        .join(books.people, "dni")
        .select("puesto", "id_uf", *CONTACT_COLUMNS, "anio", "mes", *AMOUNT_COLUMNS)
        .orderBy("puesto")
    )


def top_debtors_by_consortium(books: Books) -> DataFrame:
    """Return the three largest late fees per consortium."""
    top_debts = _select_top_debts(books, per=["id_consorcio"])
    return top_debts.select(
        "id_consorcio", "puesto", "id_uf", "id_expensa", "dni", *AMOUNT_COLUMNS
    )


def top_debtors_month_by_month(books: Books) -> DataFrame:
    """Return the three holders with the largest single-month late fees.

    Each month's fee takes only that month's payments into account.
    """
    sort_keys = [desc("late_fee"), "id_uf", "anio", "mes"]
    monthly_arrears = arrears_by_unit_month(books).join(
        get_units_with_known_holder(books).select("id_uf", "dni"), "id_uf"
    )
    top_debt_per_holder = top_k(monthly_arrears, 1, sort_keys, per=["dni"])
    amounts = (
        round_to_cents(col("due") - col("paid")),
        col("late_fee"),
        col("total_pending"),
    )
    return (
        top_k(top_debt_per_holder, NUM_TOP_DEBTORS, sort_keys)
        .withColumns(dict(zip(AMOUNT_COLUMNS, amounts)))
        .join(books.people, "dni")
        .select("puesto", "id_uf", *CONTACT_COLUMNS, "anio", "mes", *AMOUNT_COLUMNS)
        .orderBy("puesto")
    )


def _select_top_debts(books: Books, per: list[str]) -> DataFrame:
    fee = col("morosidad_calculada")
    outstanding = col("share") - col("paid")
    sort_keys = [fee.desc_nulls_last(), "id_uf", "anio", "mes", "id_expensa"]
    return (
        top_k(compute_statement_debts(books), NUM_TOP_DEBTORS, sort_keys, per)
        .withColumn("pendiente_expensa", outstanding.cast(EXACT_FEE_TYPE))
        .withColumn("total_pendiente", (outstanding + fee).cast(EXACT_FEE_TYPE))
    )


def convert_debts_to_dollars(debtors: DataFrame, books: Books) -> DataFrame:
    """Convert `top_debtors` amounts to dollars at the latest exchange rate.

    Dollar amounts are null if no rate is available.
    """
    latest_rate = (
        get_daily_rates(books).agg(F.max(struct("rate_date", "rate"))).scalar()
    )
    usd_columns = ("pendiente_expensa_usd", "morosidad_usd", "total_pendiente_usd")
    return debtors.withColumn("current", latest_rate).select(
        "puesto",
        "id_uf",
        "dni",
        "anio",
        "mes",
        "total_pendiente",
        "current.*",
        *(
            divide_to_cents(col(peso_column), col("current.rate")).alias(usd_column)
            for peso_column, usd_column in zip(AMOUNT_COLUMNS, usd_columns)
        ),
    )


def build_debtor_elements(debtors: DataFrame) -> DataFrame:
    """Return the XML attribute values and serialized element for each `top_debtors` row."""
    attribute_values = debtors.withColumn(
        "nombre_completo", concat_with_space("nombre", "apellido", null_as_empty=True)
    ).withColumnsRenamed(
        {"id_uf": "uf", "nro_telefono": "telefono", "morosidad_calculada": "morosidad"}
    )
    element = to_xml(
        struct(*_build_attribute_columns(attribute_values)), {"rowTag": XML_ELEMENT}
    )
    return attribute_values.select("puesto", *XML_ATTRIBUTES, element.alias("xml"))


def write_debtors_xml(elements: DataFrame, folder: str) -> None:
    """Write the small result of `build_debtor_elements` as a single XML document."""
    if elements.isEmpty():
        write_empty_xml(elements, XML_ROOT, folder)
    else:
        ranked = elements.coalesce(1).sortWithinPartitions("puesto")
        write_xml(
            ranked.select(*_build_attribute_columns(elements)),
            XML_ROOT,
            XML_ELEMENT,
            folder,
        )


def _build_attribute_columns(df: DataFrame) -> list[Column]:
    formatters = {
        "string": xml_text,
        EXACT_FEE_TYPE: lambda name: xml_decimal(name, places=8),
    }
    column_types = dict(df.dtypes)
    return [
        formatters.get(column_types[name], col)(name).alias(f"_{attribute}")
        for name, attribute in XML_ATTRIBUTES.items()
    ]
