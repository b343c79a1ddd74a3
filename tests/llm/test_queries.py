"""Validate the built-in jobs on sample tables against SQL, pure Python or held-out labels."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import duckdb
import pytest
from tokenizers import Tokenizer

from prorrata.cli import build_parser
from prorrata.llm import queries
from prorrata.llm.__main__ import JOBS
from prorrata.sqlspec import build_sql
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import collect_by_id
from tests.llm.plain import (
    PII_PATTERNS,
    reference_encode,
    expected_tokens,
    group_ids_by_shard,
    reference_identifiers,
)


@pytest.fixture(scope="module")
def database(medium_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels"):
        connection.execute(f"CREATE TABLE {name} AS FROM '{medium_dir}/{name}.parquet'")
    return connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(
        database.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )


def held_out(doc_id):
    return crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("name", ["exact_dedup", "jaccard_join", "decontamination"])
def test_job_matches_reference_sql(spark, medium_dir, database, name):
    result_df = getattr(queries, name)(spark, medium_dir)
    expected = database.sql(build_sql(name))
    assert result_df.columns == expected.columns
    assert collect_sorted_tuples(result_df) == sorted(expected.fetchall())


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir, database):
    actual = collect_by_id(queries.language_id(spark, medium_dir))
    labels = database.sql("SELECT doc_id, lang FROM documents").fetchall()
    assert {i: row[0] for i, row in actual.items()} == {
        i: held_out(i) for i, _ in labels
    }
    correct = [
        actual[i][1] == lang and not actual[i][3] for i, lang in labels if held_out(i)
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_toxicity_recall_and_precision_on_held_out_documents(spark, samples_dir):
    data_dir = f"{samples_dir}/sf0.1"
    labels_df = queries.read_table(spark, data_dir, "labels")
    predictions = (
        queries.toxicity(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in predictions)
    assert true_positives >= 0.8 * sum(row.toxic for row in predictions)
    assert true_positives >= 0.95 * sum(row.predicted for row in predictions)


def test_identifier_spans_come_first_and_only_documents_with_pii_change(
    spark, medium_dir, texts
):
    actual = collect_by_id(queries.personal_data(spark, medium_dir))
    assert actual.keys() == texts.keys()
    for doc_id, (*counts, digest, spans) in actual.items():
        expected_spans = list(reference_identifiers(texts[doc_id]))
        serialized = ",".join("{}:{}:{}".format(*span) for span in expected_spans)
        assert counts == [
            sum(span[0] == kind for span in expected_spans) for kind in PII_PATTERNS
        ]
        assert digest == sha256(serialized.encode()).hexdigest()
        assert spans.partition(",term:")[0] == serialized


def test_token_counts_match_reference_tokenizer(
    spark, medium_dir, texts, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    actual = collect_by_id(queries.token_counts(spark, medium_dir))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        num_tokens = len(tokenizer.encode(text))
        prefix_length = actual[doc_id][3]
        assert actual[doc_id][:3] == (len(text.encode()), num_tokens, num_tokens > 512)
        assert len(tokenizer.encode(text[:prefix_length])) <= 512
        assert (
            prefix_length == len(text)
            or len(tokenizer.encode(text[: prefix_length + 1])) > 512
        )


def test_token_ids_round_trip_through_storage(spark, medium_dir, texts, tokenizer_dir):
    expected = reference_encode(f"{tokenizer_dir}/word_bpe_49k.json", texts, end_id=1)
    digests = {
        i: (start, count, crc32(ids)) for i, (start, count, ids) in expected.items()
    }
    assert collect_by_id(queries.token_ids(spark, medium_dir)) == digests


def test_soft_mixing_matches_smoothed_source_and_language_targets(
    spark, medium_dir, database
):
    totals = expected_tokens(queries.soft_mixing(spark, medium_dir).collect())
    for group_col in ("source", "lang"):
        targets = database.sql(
            rf"""SELECT {group_col}, sum(n) OVER () * n ** 0.7 / sum(n ** 0.7) OVER () FROM (
                     SELECT {group_col}, sum(len(regexp_extract_all(text, '\S+'))) AS n
                     FROM documents GROUP BY ALL)"""
        ).fetchall()
        assert {name: totals[name] for name, _ in targets} == pytest.approx(
            dict(targets), rel=0.01
        )


def test_shards_contain_each_document_exactly_once(spark, medium_dir, texts):
    rows = queries.jump_sharding(spark, medium_dir).collect()
    assert sorted(group_ids_by_shard(rows)) == list(range(16))
    assert all(row.grown_shard in (row.shard, 16) and row.law == "key" for row in rows)
    assert sorted(row[:3] for row in rows) == sorted(
        (i, len(text.encode()) + 1, crc32(text.encode())) for i, text in texts.items()
    )


def test_every_job_has_a_subcommand():
    parser = build_parser({job.__name__: job for job in JOBS})
    assert (
        parser.parse_args(["token_ids", "in", "--output-dir", "out"]).output_dir
        == "out"
    )
