"""All addresses, numbers and names in these tests are synthetic."""

from __future__ import annotations

import math
import re
from random import Random

import pytest
from pyspark.sql.functions import col, create_map, lit, try_element_at

from prorrata.llm.identifiers import find_identifier_spans
from prorrata.llm.pii import sanitise
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, documents, random_text
from tests.llm.plain import reference_identifiers


def reference_sanitise(texts, threshold, smoothing=0.5):
    """Sanitise in pure Python. Expects lower-case words and emails separated by single spaces."""
    doc_terms = [re.findall(r"\w+", text) for text in texts]
    doc_forms = [{*terms, *(f"{term[:2]}*" for term in terms)} for terms in doc_terms]

    def discloses_entity(form, entity):
        entity_doc_ids = [i for i, text in enumerate(texts) if entity in text.split()]
        cooccurrences = [texts[i] for i in entity_doc_ids if form in doc_forms[i]]
        info_content = math.log(len(texts) / len(entity_doc_ids))
        pmi = info_content + math.log(
            len(cooccurrences) / (sum(form in forms for forms in doc_forms) + smoothing)
        )
        return pmi / info_content >= threshold

    def sanitise_word(word, entities):
        if word in entities:
            return "[EMAIL]"
        safe_forms = (
            x
            for x in (word, f"{word[:2]}*")
            if not any(discloses_entity(x, e) for e in entities)
        )
        return next(safe_forms, "[REDACTED]")

    for text in texts:
        entities = [word for word in text.split() if "@" in word]
        yield " ".join(sanitise_word(word, entities) for word in text.split())


def test_identifier_spans_match_reference(spark):
    rng = Random(1)
    fragments = [
        *"@..++- ()_a1",
        "😀",
        "é",
        "\n",
        "x@y.z",
        "10.0.",
        "256",
        "0000000000007",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+54 (11) 5555-",
        "18",
        "4222222222222",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4_000)
    ]
    spans = find_identifier_spans(col("text"))
    actual = collect_by_id(documents(spark, enumerate(texts)).select("doc_id", spans))
    for i, text in enumerate(texts):
        assert [span[:3] for span in actual[i][0]] == list(
            reference_identifiers(text)
        ), text


def test_handles_long_inputs_and_many_matches(spark):
    size = 100_000
    texts = [
        "a" * 5 * size + " @",
        "1 " * size,
        "1" * 5 * size + ".1",
        "a@b" + ".c" * size,
    ]
    docs = documents(spark, enumerate([*texts, "é 1.2.3.4, " * size]))
    actual = collect_by_id(sanitise(docs).select("doc_id", "text"))
    assert [actual[i][0] for i in range(5)] == [
        *texts[:3],
        "[EMAIL]",
        "é [IP], " * size,
    ]


def test_term_replacement_matches_reference(spark, without_python):
    rng, texts = Random(2), []
    for _ in range(400):
        person_id = rng.randrange(40)
        pii_terms = [
            f"{'kaq' if person_id % 2 else 'z'}{person_id}",
            f"q{person_id}@x.yy",
        ]
        texts.append(
            " ".join([random_text(rng, 12), *(x for x in pii_terms if person_id < 8)])
        )
    texts += [*texts[:20], "kaq1 without an address"]
    expected = list(reference_sanitise(texts, 0.8))
    actual = collect_by_id(
        sanitise(documents(spark, enumerate(texts)), 0.8).select("doc_id", "text")
    )
    assert [actual[i][0] for i in range(len(texts))] == expected
    assert all(
        marker in " ".join(expected) for marker in ("ka* [EMAIL]", "[REDACTED] [EMAIL]")
    )


@pytest.mark.parametrize("copies", [1, 50])
def test_masks_name_cooccurring_with_email_in_one_text(spark, copies):
    other_texts = ["write to zoe"] * 200
    docs = documents(
        spark, enumerate(["write to Zorbina a1@x.yy"] * copies + other_texts)
    )
    counts = dict(sanitise(docs).groupBy("text").count().collect())
    assert counts == {"write to zo* [EMAIL]": copies, "write to zoe": 200}


@pytest.mark.parametrize("smoothing", [0.0, 0.5])
def test_mixed_rare_and_common_entities_match_reference(spark, smoothing):
    rng, texts = Random(3), []
    for _ in range(200):
        person_ids = {int(120 * rng.random() ** 3) for _ in range(rng.randint(0, 3))}
        texts.append(
            " ".join(
                [
                    random_text(rng, 10),
                    *(f"q{person_id}@x.yy" for person_id in person_ids),
                ]
            )
        )
    texts += texts[:10] * 3
    result_df = sanitise(documents(spark, enumerate(texts)), 0.8, smoothing=smoothing)
    expected = list(reference_sanitise(texts, 0.8, smoothing))
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == expected


def test_large_contact_list_avoids_term_email_cross_join(spark):
    contacts = [f"name{n} p{n}@x.yy" for n in range(30_000)]
    result_df = sanitise(documents(spark, enumerate([*contacts, " ".join(contacts)])))
    counts = dict(result_df.groupBy("text").count().collect())
    assert counts == {"na* [EMAIL]": 30_000, " ".join(["na* [EMAIL]"] * 30_000): 1}


def test_taxonomy_generalises_terms_and_spans_use_original_offsets(spark):
    taxonomy = create_map(*map(lit, ["ushuaia", "town", "lima", "town"]))
    texts = ["😀 Ushuaia, A@b.cc Xavi", "in a@B.cc ushuaia xavi", *(["in Lima"] * 20)]
    docs = documents(spark, enumerate(texts))
    result_df = sanitise(docs, generalise=lambda term: try_element_at(taxonomy, term))
    first_row = result_df.where("doc_id = 0").first()
    assert first_row.text == "😀 town, [EMAIL] [REDACTED]"
    spans = [span[:3] for span in first_row.spans]
    assert spans == [("email", 11, 17), ("term", 2, 9), ("term", 18, 22)]


def test_handles_edge_case_rows_and_overlapping_identifiers(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    overlapping = f"{bom}+4222222222222 or 1.2.3.4@x.yy{bom}!"
    docs = documents(spark, EDGE_CASE_ROWS + [(None, overlapping)] * 2, clashing=True)
    result_df = sanitise(docs)
    assert sorted(result_df.columns) == sorted(docs.columns)
    expected = [row[1] or "" for row in EDGE_CASE_ROWS] + [
        f"{bom}[PHONE] or [EMAIL]{bom}!"
    ] * 2
    assert sorted(row.text for row in result_df.collect()) == sorted(expected)


def test_handles_empty_input(spark):
    assert sanitise(documents(spark, [])).collect() == []
