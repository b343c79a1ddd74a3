from __future__ import annotations

from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from prorrata.llm.segments import WIDE_SPACES
from prorrata.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, collect_by_id, documents
from tests.llm.plain import reference_encode

TEXT_FRAGMENTS = [
    *"   \n\t|||'sΣİe9.,!語😀\N{COMBINING ACUTE ACCENT}",
    *WIDE_SPACES[::4],
    "<|endoftext|>",
    "<|startoftext|>",
    "Word",
    "| |",
]


@pytest.mark.parametrize(
    "name, end_id", [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_stored_token_ids_match_reference_tokenizer(
    spark, configure, tokenizer_dir, output, name, end_id
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "300",
        }
    )
    rng = Random(1)
    doc_ids = rng.sample(range(-(10**6), 10**6), 3_000)
    texts = {
        i: "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 40))) for i in doc_ids
    }
    write_token_store(documents(spark, texts.items()), output, end_id, name)
    expected = reference_encode(f"{tokenizer_dir}/{name}", texts, end_id)
    assert collect_by_id(read_token_store(spark, output)) == expected

    for min_id, max_id in (
        (doc_ids[0], doc_ids[0]),
        (-5_000, 400_000),
        (doc_ids[1] + 1, doc_ids[1] + 1),
    ):
        expected_in_range = {
            i: row for i, row in expected.items() if min_id <= i <= max_id
        }
        assert (
            collect_by_id(read_token_store(spark, output, min_id, max_id))
            == expected_in_range
        )

    blocks_df = spark.read.parquet(f"{output}/blocks")
    num_blocks, index_bytes = blocks_df.agg(count("*"), F.sum(length("bounds"))).first()
    assert num_blocks > 8 and 8 * index_bytes / len(texts) < 10


def test_handles_edge_case_rows(spark, tokenizer_dir, output):
    write_token_store(documents(spark, EDGE_CASE_ROWS, clashing=True), output, end_id=1)
    expected = reference_encode(
        f"{tokenizer_dir}/word_bpe_49k.json", EDGE_CASE_TEXTS, 1
    )
    assert collect_by_id(read_token_store(spark, output)) == expected


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, tokenizer_dir, output
):
    write_token_store(documents(spark, []), output, end_id=1)
    assert read_token_store(spark, output).collect() == []
    with pytest.raises(AnalysisException):
        write_token_store(documents(spark, [(1, "a")]), output, end_id=1)
