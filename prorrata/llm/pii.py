"""Information-theoretic sanitisation of personal data (PII), using only Spark SQL.

Masking an address or a number is not enough if a co-occurring term still identifies the person.
The protected entities are the identifiers found in the corpus (see `identifiers`). A term t
discloses the fraction PMI(e; t) / IC(e) of an entity e, where over all rows

    PMI(e; t) = log(p(e, t) / (p(e) p(t)))   and   IC(e) = -log p(e).

A term that reaches the disclosure threshold is replaced by its generalisation, or redacted if that
also reaches the threshold (Sánchez and Batet, "C-sanitized", 2016). Every entity is scored,
regardless of how few rows contain it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    inline,
    isnull,
    lit,
    log,
    lower,
    octet_length,
    regexp_extract_all,
    repeat,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from prorrata.llm.corpus import text_or_empty
from prorrata.llm.identifiers import find_identifier_spans
from prorrata.llm.spans import let, match_spans, replace_spans
from prorrata.operators.joins import lookup_join
from prorrata.operators.layout import with_columns_once
from prorrata.session import configure_for_skew
from prorrata.sources.scratch import keeps_only_result, materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_PLACEHOLDER = "[REDACTED]"


def stem(term: Column) -> Column:
    """Generalise a term to its first two characters and a wildcard, without needing a taxonomy."""
    return concat(substring(term, 1, 2), lit("*"))


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    *,
    smoothing: float = 0.5,
    generalise: Callable[[Column], Column] = stem,
) -> DataFrame:
    """Sanitise `text` and add the `spans` of the original text that were replaced.

    Each span has `kind`, `start`, `end` and `replacement`. Identifier spans come first, ordered by
    kind and start, followed by spans of kind `term`. A term is replaced in texts that contain an
    entity for which its disclosure is at least `max_disclosure`, so texts without identifiers are
    never changed. `generalise` maps a lowercase term to a broader one, for example by taxonomy
    lookup, or to null if there is none.

    To downweight chance co-occurrences, each term is counted as occurring in `smoothing` additional
    rows without the entity; 0 uses the raw counts. With the defaults, a term and an entity that
    each occur once, in the same row, reach the threshold in a corpus of 58 rows or more.

    All rows are kept and counted, regardless of id. Null texts become empty strings, an existing
    `spans` column is overwritten, and empty input gives empty output.
    """
    if smoothing < 0:
        raise ValueError("smoothing must not be negative")
    configure_for_skew(docs.sparkSession)
    docs = docs.drop("spans").withColumn("text", text_or_empty())
    rows = docs.select("text", struct("*").withField("text", lit("")).alias("row"))
    rows = with_columns_once(rows, spans=find_identifier_spans(col("text")))
    pii_rows = rows.where(size("spans") > 0).withColumn("text_key", _text_key())
    term_spans = _find_revealing_terms(
        docs, pii_rows, max_disclosure, smoothing, generalise
    )

    identifier_spans = transform("spans", lambda span: span.dropFields("entity"))
    # Only rows that contain an identifier are shuffled.
    annotated_rows = pii_rows.join(term_spans, "text_key", "left").unionByName(
        rows.where(size("spans") == 0), allowMissingColumns=True
    )
    annotated_rows = with_columns_once(
        annotated_rows, spans=concat(identifier_spans, coalesce("terms", array()))
    )
    sanitised_text = replace_spans(
        col("text"), col("spans"), lambda span, _: span["replacement"]
    )
    sanitised_rows = annotated_rows.select(
        col("row").withField("text", sanitised_text).alias("row"), "spans"
    )
    return sanitised_rows.select("row.*", "spans")


@keeps_only_result
def _find_revealing_terms(
    docs: DataFrame,
    holders: DataFrame,
    max_disclosure: float,
    smoothing: float,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return the spans of the `terms` to replace for each `text_key`.

    `holders` contains the rows that have at least one identifier.
    """
    first_aggs = (first(name).alias(name) for name in ("text", "spans"))
    distinct_texts = materialize(
        holders.groupBy("text_key").agg(count("*").alias("copies"), *first_aggs)
    )
    entity_groups = materialize(_group_cooccurring_entities(distinct_texts))
    mentions = materialize(_extract_mentions(distinct_texts, generalise))
    forms = materialize(_hash_distinct_forms(mentions))

    cooccurrences = _find_cooccurrences(forms, entity_groups)
    joint_counts = cooccurrences.groupBy("circle", "circle_rows", "form").agg(
        F.sum("copies").alias("joint_rows")
    )
    joint_counts = joint_counts.unionByName(
        _pair_forms_with_rarest_entity(forms, entity_groups), allowMissingColumns=True
    )
    information_content = log(lit(float(docs.count())) / col("circle_rows"))
    pmi = information_content + log(col("joint_rows") / (col("form_rows") + smoothing))
    pair_counts = lookup_join(
        joint_counts, _compute_document_frequencies(docs, generalise), "form", "inner"
    )
    unsafe_pairs = materialize(
        pair_counts.where(try_divide(pmi, information_content) >= max_disclosure)
    )
    unsafe_across_texts = cooccurrences.join(
        unsafe_pairs.dropna(subset="circle"), ["circle", "form"], "left_semi"
    )
    unsafe_within_text = unsafe_pairs.select("text_key", "form").dropna()
    unsafe_forms = materialize(
        unsafe_across_texts.select("text_key", "form")
        .union(unsafe_within_text)
        .distinct()
    )

    unsafe_generalisations = unsafe_forms.selectExpr(
        "text_key", "form AS wider", "true AS unsafe"
    )
    hashed_mentions = mentions.withColumns(
        {"form": xxhash64("term"), "wider": xxhash64("broader")}
    )
    replacement = coalesce(
        when(isnull("unsafe"), col("broader")), lit(REDACTION_PLACEHOLDER)
    )
    span = struct(
        lit("term").alias("kind"), "start", "end", replacement.alias("replacement")
    )
    return (
        hashed_mentions.join(unsafe_forms, ["text_key", "form"])
        .join(unsafe_generalisations, ["text_key", "wider"], "left")
        .groupBy("text_key")
        .agg(sort_array(collect_list(span)).alias("terms"))
    )


def _group_cooccurring_entities(texts: DataFrame) -> DataFrame:
    """Return each text's entity groups, with the number of rows that contain them.

    Entities that occur in exactly the same texts have identical statistics and form one group
    (`circle`). Each group's longest text is flagged `only_searched` (see `_find_cooccurrences`).
    """
    entity = explode(array_distinct("spans.entity")).alias("entity")
    text_entities = texts.select(
        "text_key", "copies", octet_length("text").alias("size"), entity
    )
    entity_stats = text_entities.groupBy("entity").agg(
        bit_xor(xxhash64("text_key")).alias("circle"),
        F.sum("copies").alias("circle_rows"),
        F.max(struct("size", "text_key")).alias("longest"),
    )
    is_longest = col("text_key") == col("longest.text_key")
    columns = (
        "text_key",
        "copies",
        "circle",
        "circle_rows",
        is_longest.alias("only_searched"),
    )
    return (
        lookup_join(text_entities, entity_stats, "entity", "inner")
        .select(*columns)
        .distinct()
    )


def _hash_distinct_forms(mentions: DataFrame) -> DataFrame:
    """Return each text's distinct terms and generalisations, hashed as `form`."""
    forms = mentions.select(
        "text_key", explode(array_compact(array("term", "broader")))
    )
    return forms.select("text_key", xxhash64("col").alias("form")).distinct()


def _pair_forms_with_rarest_entity(
    forms: DataFrame, entity_groups: DataFrame
) -> DataFrame:
    """Pair each text's forms with its rarest entity, using the text's copy count as `joint_rows`.

    That count is a lower bound, and is exact if no other text contains both. For equal joint counts,
    disclosure is highest for the rarest entity, so the text's other entities can be skipped.
    """
    rarest_entities = entity_groups.groupBy("text_key").agg(
        F.min("circle_rows").alias("circle_rows"), first("copies").alias("joint_rows")
    )
    return forms.join(rarest_entities, "text_key")


def _find_cooccurrences(forms: DataFrame, entity_groups: DataFrame) -> DataFrame:
    """Return (text, entity group, `form`) rows for forms found outside the group's longest text.

    The longest text is only probed for forms from the group's other texts;
    `_pair_forms_with_rarest_entity` covers its remaining forms. This avoids a cross product between
    the terms and the many addresses of a text such as a contact directory.
    """
    pairs = forms.join(entity_groups.where("NOT only_searched"), "text_key")
    probes = pairs.select("circle", "form").distinct()
    probes = probes.join(entity_groups.where("only_searched"), "circle")
    return materialize(
        pairs.unionByName(probes.join(forms, ["text_key", "form"], "left_semi"))
    )


def _extract_mentions(
    texts: DataFrame, generalise: Callable[[Column], Column]
) -> DataFrame:
    """Extract each `term` outside identifier spans, with its offsets and generalisation (`broader`)."""
    masked_text = replace_spans(
        col("text"), col("spans"), lambda _, n: repeat(lit(" "), n)
    )
    matches = texts.select(
        "text_key",
        inline(let(masked_text, lambda text: match_spans(text, TERM_PATTERN))),
    )
    terms = matches.select("text_key", "start", "end", lower("value").alias("term"))
    return terms.withColumn("broader", generalise(col("term")))


def _compute_document_frequencies(
    docs: DataFrame, generalise: Callable[[Column], Column]
) -> DataFrame:
    """Count the corpus rows that contain each term and each generalisation, keyed by hash."""

    def hash_forms(terms: Column) -> Column:
        term_hashes = transform(terms, lambda term: xxhash64(term))
        return array_union(
            term_hashes, transform(terms, lambda term: xxhash64(generalise(term)))
        )

    words = array_distinct(regexp_extract_all("text", lit(TERM_PATTERN), 0))
    form = explode(let(transform(words, lambda word: lower(word)), hash_forms)).alias(
        "form"
    )
    return docs.select(form).groupBy("form").agg(count("*").alias("form_rows"))


def _text_key() -> Column:
    return unhex(substring(sha2("text", 256), 1, 32))
