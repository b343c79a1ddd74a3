"""Synthetic test corpora."""

from __future__ import annotations

from random import Random

import pyarrow as pa

# Three synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "pu", "ta", "wi", "o"],
    "bb": ["str", "ung", "ber", "ach", "ö", "zel", "kt", "ei"],
    "cc": ["жа", "ло", "ни", "ст", "ва", "ко", "ре", "ы"],
}

# The operators' output and intermediate column names, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "spans",
    "shard",
    "slot",
    "row",
    "size",
    "copies",
    "rate",
    "keep_id",
    "set_id",
    "label",
    "domain",
    "listed",
    "place",
    "prefix_tokens",
    "_slice",
    "count",
    "a.b",
    "c`d",
)

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Covers nulls in every column; empty, blank and very long texts; and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (1, None, "aa", "s"),
    (2, "", None, "s"),
    (3, " \t\n", "aa", None),
    (4, "kalo mina puta", "aa", "s"),
    (4, "kalo mina puta", "aa", "s"),
    (5, "kalo mina puta", None, None),
    (6, "berach strung", "bb", "t"),
    (6, "zelei berung achkt", "bb", "t"),
    (None, "tawi olo", "aa", "t"),
    (-(2**63), "kalo mina puta tawi olo naka " * 40_000, "aa", "s"),
    (2**63 - 1, "ach" * 20_000, "bb", "t"),
]
# The same rows as normalized by operators that require a unique, non-null `doc_id`.
EDGE_CASE_TEXTS = {row[0]: row[1] or "" for row in EDGE_CASE_ROWS if row[0] is not None}


def documents(spark, rows, clashing=False):
    """Build a three-partition DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in CONFLICTING_COLUMN_NAMES if clashing else ():
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def random_words(rng: Random, count: int, language: str = "aa") -> list[str]:
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: Random, count: int, language: str = "aa") -> str:
    return " ".join(random_words(rng, count, language))


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of `words` with up to `num_edits` replacements, insertions or deletions."""
    edited = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return edited


def collect_by_id(df) -> dict:
    """Collect a mapping from `doc_id` to the remaining columns, asserting that IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: tuple(row)[1:] for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
