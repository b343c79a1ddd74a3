"""Import the people files: owners and tenants keyed by national ID (DNI), in numbered deliveries.

Validation rules are scoped to a single delivery, so all deliveries are validated in one pass.
Delivery order only determines each person's earliest and latest record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    struct,
    trim,
    when,
    zeroifnull,
)

from prorrata.functions import text
from prorrata.operators.joins import lookup_join
from prorrata.operators.merge import INSERT, get_latest_records, merge_action, upsert
from prorrata.sources.books import Warehouse
from prorrata.sources.delimited import (
    PEOPLE_LAYOUT,
    FileLayout,
    select_quarantined_lines,
)
from prorrata.sources.schemas import OWNER, TENANT
from prorrata.sources.scratch import materialize, temporary_tables

TRACKED_COLUMNS = ("email", "nro_telefono", "cvu_o_cbu", "id_tipo_persona")


def validate_people(lines: DataFrame, layout: FileLayout = PEOPLE_LAYOUT) -> DataFrame:
    """Return each data line with its raw fields, its DNI parsed as `number`, and duplicate flags.

    `number_repeated` is true if another line in the delivery has the same numeric DNI.
    `spelling_repeated` also requires the same string, so 0123 and 123 do not match.
    """
    parsed_df = layout.parse(lines, trim=False).withColumns(
        {"number": text.to_int("dni"), "spelling": trim("dni")}
    )
    keys = ["entrega", "number", "spelling"]
    duplicates_df = (
        parsed_df.where(col("number").isNotNull())
        .groupBy(*keys)
        .count()
        .withColumn(
            "copies", F.sum("count").over(Window.partitionBy("entrega", "number"))
        )
        .where(col("copies") > 1)
    )
    flags = {
        "number_repeated": col("copies").isNotNull(),
        "spelling_repeated": zeroifnull("count") > 1,
    }
    return (
        lookup_join(parsed_df, duplicates_df, keys)
        .withColumns(flags)
        .drop("spelling", "count", "copies")
    )


def build_error_log(validated_df: DataFrame) -> DataFrame:
    """Return one row per well-formed (seven-field) line and failed rule, with the raw fields."""
    return validated_df.where("well_formed").select(
        "id_linea",
        text.explode_matching_labels(_error_rules()).alias("tipo_error"),
        "entrega",
        "dni",
        "nombre",
        "apellido",
        "email",
        "telefono",
        "cvu_cbu",
    )


def _error_rules() -> dict[str, Column]:
    is_blank = text.trim_to_null("dni").isNull()
    # The keys are the four error types written to the error log.
    return {
        "DNI duplicado": col("spelling_repeated"),
        "DNI nulo/vacío": is_blank,
        "DNI no numérico": ~is_blank & col("number").isNull(),
        "Email inválido": ~text.is_email("email"),
    }


def get_malformed_lines(validated_df: DataFrame) -> DataFrame:
    """Return lines with the wrong number of fields, which do not fit the error log schema."""
    return select_quarantined_lines(
        validated_df.withColumn("reason", when(~col("well_formed"), "MALFORMED"))
    )


def get_valid_people(validated_df: DataFrame) -> DataFrame:
    """Return cleaned rows to merge, one per delivery and DNI, dropping all copies of duplicates."""
    return validated_df.where(_is_valid_person()).select(
        "entrega",
        col("number").cast("bigint").alias("dni"),
        text.normalize_name("nombre").alias("nombre"),
        text.normalize_name("apellido").alias("apellido"),
        text.clean_email("email").alias("email"),
        trim("telefono").alias("nro_telefono"),
        text.clean_bank_key("cvu_cbu").alias("cvu_o_cbu"),
        when(text.to_int("inquilino") == 1, TENANT)
        .otherwise(OWNER)
        .alias("id_tipo_persona"),
    )


def _is_valid_person() -> Column:
    has_email = col("email").isNotNull() & text.is_email("email")
    return col("number").isNotNull() & ~col("number_repeated") & has_email


def build_action_log(valid_df: DataFrame, people_df: DataFrame) -> DataFrame:
    """Add `accion`: UPDATE if the DNI is stored or valid in an earlier delivery, else INSERT."""
    existing_df = people_df.select("dni", lit(True).alias("stored"))
    seen_before = col("entrega") > F.min("entrega").over(Window.partitionBy("dni"))
    return valid_df.join(existing_df, "dni", "left").select(
        "entrega",
        merge_action(col("stored") | seen_before).alias("accion"),
        *valid_df.drop("entrega").columns,
    )


@temporary_tables()
def import_people(
    lines: DataFrame, warehouse: Warehouse, layout: FileLayout = PEOPLE_LAYOUT
) -> DataFrame:
    """Upsert all deliveries into `persona` in one batch and return the action log."""
    people_df = warehouse.books.people
    validated_df = materialize(validate_people(lines, layout))
    valid_df = get_valid_people(validated_df)
    warehouse.publish(
        "import_people",
        replace={
            "persona": upsert(
                people_df, get_latest_records(valid_df, ["dni"], ["entrega"]), "dni"
            ),
            "people_log": build_action_log(valid_df, people_df),
            "people_errors": build_error_log(validated_df),
            "people_quarantine": get_malformed_lines(validated_df),
        },
    )
    return warehouse.store.read("people_log")


def delivery_balance(
    lines: DataFrame, people_df: DataFrame, layout: FileLayout = PEOPLE_LAYOUT
) -> DataFrame:
    """Count each delivery's data lines by outcome, including those dropped with no logged error."""
    validated_df = materialize(validate_people(lines, layout))
    drop_reasons = {
        "malformed": ~col("well_formed"),
        "logged": text.first_matching_label(_error_rules()).isNotNull(),
        "silent_duplicates": col("number_repeated"),
        "silent_no_email": col("email").isNull(),
    }
    dropped_df = validated_df.where(~_is_valid_person()).select(
        "entrega", text.first_matching_label(drop_reasons).alias("fate")
    )
    merged_df = build_action_log(get_valid_people(validated_df), people_df).select(
        "entrega",
        when(col("accion") == INSERT, "inserted").otherwise("updated").alias("fate"),
    )
    headers_df = lines.where(~layout.is_data).select("entrega", lit(None).alias("fate"))
    counts = [
        count_if(col("fate") == x).alias(x)
        for x in (*drop_reasons, "inserted", "updated")
    ]
    outcomes_df = dropped_df.unionByName(merged_df).unionByName(headers_df)
    return outcomes_df.groupBy("entrega").agg(
        count("fate").alias("data_lines"), *counts
    )


def detail_versions(valid_df: DataFrame, people_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each person's contact and bank data, versioned by delivery.

    The stored row comes first and has a null `from_entrega`; the current version has a null
    `to_entrega`.
    """
    history_df = people_df.unionByName(valid_df, allowMissingColumns=True)
    window = Window.partitionBy("dni").orderBy(asc_nulls_first("entrega"))
    details = struct(*TRACKED_COLUMNS)
    return (
        history_df.withColumn("changed", ~details.eqNullSafe(lag(details).over(window)))
        .where("changed")
        .select(
            "dni",
            row_number().over(window).alias("version_no"),
            col("entrega").alias("from_entrega"),
            lead("entrega").over(window).alias("to_entrega"),
            *TRACKED_COLUMNS,
        )
    )
