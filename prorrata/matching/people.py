"""Link people by shared contact details to find duplicate records and households."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    levenshtein,
    lower,
    regexp_replace,
    struct,
    trim,
    zeroifnull,
)

from prorrata.functions.text import concat_with_space
from prorrata.operators.graph import connected_components
from prorrata.operators.joins import lookup_join
from prorrata.operators.merge import find_duplicate_keys
from prorrata.sources.books import Books

# Values shared by more people than this are treated as placeholders and excluded from matching.
PLACEHOLDER_COUNT_THRESHOLD = 20
MAX_NAME_EDITS = 2
CONTACT_KEYS = ["channel", "value"]


def find_shared_contacts(books: Books) -> DataFrame:
    """Return each person's `dni` and `name` for every `channel` and `value` shared with others.

    Values are counted first so that placeholders are dropped before people are grouped by value.
    """
    channels = {
        "email": lower(trim("email")),
        "phone": regexp_replace("nro_telefono", "[^0-9]", ""),
        "account": trim("cvu_o_cbu"),
    }
    name = regexp_replace(
        trim(lower(concat_with_space("nombre", "apellido"))), " +", " "
    )
    contacts = (
        books.people.withColumns({"name": name, **channels})
        .unpivot(["dni", "name"], [*channels], *CONTACT_KEYS)
        .where(col("value") != "")
    )
    shared_keys = find_duplicate_keys(contacts, CONTACT_KEYS).where(
        col("copies") <= PLACEHOLDER_COUNT_THRESHOLD
    )
    return lookup_join(contacts, shared_keys, CONTACT_KEYS, "left_semi")


def similar_people(books: Books) -> DataFrame:
    """Pair linked people whose names are within `MAX_NAME_EDITS` edits, and flag shared channels."""
    preceding_window = (
        Window.partitionBy(*CONTACT_KEYS)
        .orderBy("dni")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The collected list is bounded: it always has fewer than PLACEHOLDER_COUNT_THRESHOLD entries.
    preceding_people = collect_list(struct("dni", "name")).over(preceding_window)
    return (
        find_shared_contacts(books)
        .dropna(subset="name")
        .withColumn("earlier", preceding_people)
        .withColumn("other", explode("earlier"))
        .withColumn("distance", levenshtein("other.name", "name", MAX_NAME_EDITS))
        .where(col("distance") >= 0)
        .groupBy(col("other.dni").alias("dni_a"), col("dni").alias("dni_b"), "distance")
        .agg(
            *(
                bool_or(col("channel") == channel).alias(f"same_{channel}")
                for channel in ("email", "phone", "account")
            )
        )
    )


def build_identity_groups(books: Books) -> DataFrame:
    """Assign each person to a connected component of shared contacts, keyed by its lowest `dni`."""
    min_dni = F.min("dni").over(Window.partitionBy(*CONTACT_KEYS))
    edges = (
        find_shared_contacts(books)
        .select("dni", min_dni)
        .toDF("a", "b")
        .where("a != b")
    )
    components = connected_components(edges).withColumnRenamed("node", "dni")
    unit_counts = books.units.groupBy(col("dni_persona").alias("dni")).agg(
        count("*").alias("units")
    )
    members = (
        books.people.join(components, "dni", "left")
        .join(unit_counts, "dni", "left")
        .select("dni", "units", coalesce("component", "dni").alias("component"))
    )
    groups = members.groupBy("component").agg(
        F.min("dni").alias("group_id"),
        count("*").alias("group_size"),
        zeroifnull(F.sum("units")).alias("group_units"),
    )
    return lookup_join(members, groups, "component").drop("component", "units")
