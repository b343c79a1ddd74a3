"""Classify extraordinary works by their descriptions and compare costs within each kind.

A description names an action and its object, often followed by a location and contract terms.
Across the corpus, words that identify the work are specific and tend to appear early, while
locations and boilerplate are frequent or appear late. A work's kind is its top two keywords.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    desc,
    explode,
    left,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
)

from prorrata.accounts.billed import is_extraordinary_charge
from prorrata.functions.calendar import year_of
from prorrata.functions.money import round_to_cents, total
from prorrata.operators.joins import lookup_join
from prorrata.operators.ranking import rank_distinct_values, select_median_rows, top_k
from prorrata.sources.books import Books
from prorrata.sources.scratch import materialize

WORDS_PER_KIND = 2
NO_DESCRIPTION_LABEL = "sin detalle"
# Matches a word and an optional trailing period, which may indicate an abbreviation.
WORD_PATTERN = r"\p{L}{3,}\.?"
MAX_ABBREVIATION_LENGTH = 6
ACCENTED, UNACCENTED = "áéíóúüñ", "aeiouun"


def aggregate_works(books: Books) -> DataFrame:
    """Return one row per work with the amount `billed` to date and all installments' `full_cost`.

    A charge with missing or invalid installment numbers is treated as a single-installment work.
    """
    has_valid_installment = col("cuota_actual").between(1, col("total_cuotas"))
    installment_number = when(has_valid_installment, col("cuota_actual")).otherwise(1)
    installment_count = when(has_valid_installment, col("total_cuotas")).otherwise(1)
    avg_installment = avg(when(col("importe") > 0, col("importe")))
    return (
        books.charges.where(is_extraordinary_charge())
        .join(books.statements, "id_expensa")
        .groupBy(
            "id_consorcio",
            trim("concepto").alias("concepto"),
            installment_count.alias("installments"),
            (col("month") - installment_number + 1).alias("start"),
        )
        .agg(
            F.min("id").alias("first_charge_id"),
            year_of(F.min("month")).alias("anio"),
            count("*").alias("charges"),
            total("importe").alias("billed"),
            round_to_cents(avg_installment * col("installments")).alias("full_cost"),
        )
        .drop("start")
    )


def classify_descriptions(descriptions: DataFrame) -> DataFrame:
    """Assign a `kind` to each distinct `concepto` that contains at least one keyword."""
    tokens = materialize(
        _expand_abbreviations(materialize(_tokenize_descriptions(descriptions)))
    )
    corpus_size = descriptions.agg(count("*")).scalar()
    doc_frequency = count("*")
    # Words found in only one description (typos, surnames) cannot group works, so get zero weight.
    weight = (
        log1p(corpus_size / col("uses")) * (1 - 1 / col("uses")) / col("usual_place")
    )
    weights = (
        tokens.groupBy("word")
        .agg(doc_frequency.alias("uses"), avg("place").alias("usual_place"))
        .withColumn("weight", weight)
    )
    keywords = top_k(
        lookup_join(tokens, weights, "word"),
        WORDS_PER_KIND,
        [desc("weight"), "place"],
        ["concepto"],
    )
    sorted_words = sort_array(collect_list(struct("usual_place", "word")))
    return keywords.groupBy("concepto").agg(
        array_join(sorted_words["word"], " ").alias("kind")
    )


def _tokenize_descriptions(descriptions: DataFrame) -> DataFrame:
    """Return lowercase, unaccented tokens with their position (`place`), excluding stop words."""

    def normalize_text(text: Column) -> Column:
        return translate(
            lower(regexp_replace(text, r"\p{M}", "")), ACCENTED, UNACCENTED
        )

    stop_words = " ".join(StopWordsRemover.loadDefaultStopWords("spanish"))
    tokens = regexp_extract_all(normalize_text(col("concepto")), lit(WORD_PATTERN), 0)
    filtered_tokens = array_except(tokens, split(normalize_text(lit(stop_words)), " "))
    return descriptions.select("concepto", posexplode(filtered_tokens)).select(
        "concepto",
        (col("pos") + 1).alias("place"),
        replace("col", lit(".")).alias("word"),
        col("col").endswith(".").alias("pointed"),
    )


def _expand_abbreviations(tokens: DataFrame) -> DataFrame:
    """Expand short words that always end in a period to the most frequent word with that prefix."""
    vocabulary = tokens.groupBy("word").agg(
        count("*").alias("uses"), bool_and("pointed").alias("abbreviation")
    )
    prefixes = transform(
        sequence(lit(3), lit(MAX_ABBREVIATION_LENGTH)), lambda n: left("word", n)
    )
    expansions = (
        vocabulary.where(~col("abbreviation"))
        .select(explode(prefixes).alias("word"), struct("uses", "word").alias("longer"))
        .groupBy("word")
        .agg(F.max("longer")["word"].alias("meaning"))
        .join(vocabulary.where("abbreviation"), "word", "left_semi")
    )
    return (
        lookup_join(tokens, expansions, "word")
        .groupBy("concepto", coalesce("meaning", "word").alias("word"))
        .agg(F.min("place").alias("place"))
    )


def compare_works_by_kind(books: Books) -> DataFrame:
    """Classify each work and compare its full cost with other works of the same kind."""
    all_works = materialize(aggregate_works(books))
    kinds = classify_descriptions(all_works.select("concepto").dropna().distinct())
    classified = materialize(
        lookup_join(all_works, kinds, "concepto").fillna(NO_DESCRIPTION_LABEL, "kind")
    )
    works_with_cost = classified.dropna(subset="full_cost")
    cost_ranks = materialize(
        rank_distinct_values(works_with_cost, ["kind"], "full_cost")
    )
    medians = select_median_rows(cost_ranks).select(
        "kind", col("full_cost").alias("median_cost")
    )
    kind_counts = classified.groupBy("kind").agg(
        count("*").alias("kind_works"),
        countDistinct("id_consorcio").alias("kind_buildings"),
    )
    ranked = classified.join(cost_ranks, ["kind", "full_cost"], "left")
    return lookup_join(
        ranked, kind_counts.join(medians, "kind", "left"), "kind"
    ).select(
        "first_charge_id",
        "id_consorcio",
        "anio",
        "kind",
        "concepto",
        "installments",
        "charges",
        "billed",
        "full_cost",
        "kind_works",
        "kind_buildings",
        "median_cost",
        col("rank").alias("cost_rank"),
        (col("full_cost").cast("double") / col("median_cost")).alias("cost_ratio"),
    )
