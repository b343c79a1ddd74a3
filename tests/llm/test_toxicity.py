from __future__ import annotations

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from prorrata.llm import queries
from prorrata.llm.sampling import SampleLimits
from prorrata.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

# Synthetic placeholders for insults and identity group names.
INSULTS = ["grubx", "snerf", "vogz"]
GROUPS = ["quixes", "zarbs", "fyrds"]


def table(spark, rows):
    return spark.createDataFrame(rows, "text string, toxic int")


def accuracy(model, rows):
    texts, labels = zip(*rows)
    return np.mean((model.scores(pa.array(texts)).to_numpy() >= 0.5) == labels)


def make_examples(seed, num_examples, is_toxic, insult_share=0.5):
    rng = Random(seed)
    for _ in range(num_examples):
        has_insult = rng.random() < insult_share
        has_group = rng.random() < 0.5
        keywords = [rng.choice(INSULTS)] * has_insult + [rng.choice(GROUPS)] * has_group
        yield " ".join([random_text(rng, rng.randint(3, 30)), *keywords]), int(
            is_toxic(has_insult, has_group)
        )


@pytest.fixture(scope="module")
def insult_model(spark):
    rows = make_examples(1, 4_000, lambda has_insult, _: has_insult, insult_share=0.05)
    return train_toxicity_model(table(spark, rows), SampleLimits(rows=600))


def test_learns_toxicity_requiring_both_insult_and_group(spark):
    model = train_toxicity_model(table(spark, make_examples(1, 800, min)))
    assert accuracy(model, make_examples(2, 400, min)) > 0.98


def test_learns_nonlinear_feature_interactions(spark):
    def xor(has_insult, has_group):
        return has_insult != has_group

    model = train_toxicity_model(table(spark, make_examples(1, 2_500, xor)))
    held_out_rows = list(make_examples(2, 400, xor))
    assert accuracy(model, held_out_rows) > 0.95
    assert accuracy(replace(model, vectors=0 * model.vectors), held_out_rows) < 0.8


def test_detects_insult_at_end_of_long_text_without_length_bias(insult_model):
    long_text = random_text(Random(3), 50_000)
    assert (
        accuracy(
            insult_model,
            [(long_text, 0), (f"{long_text} SNERF!", 1), ("grubxing", 1), ("", 0)],
        )
        == 1
    )


def test_duplicate_labels_do_not_dominate_training_sample(spark, tmp_path):
    rows = list(make_examples(5, 300, lambda has_insult, _: has_insult))
    documents(spark, enumerate(text for text, _ in rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    doc_ids = [*range(len(rows)), *[1] * 100_000]
    labels = pa.table({"doc_id": doc_ids, "toxic": [rows[i][1] for i in doc_ids]})
    spark.createDataFrame(labels).write.parquet(f"{tmp_path}/labels.parquet")
    predictions = (
        queries.toxicity(spark, str(tmp_path), max_labels=300)
        .where("held_out")
        .collect()
    )
    assert predictions and all(
        row.predicted == rows[row.doc_id][1] for row in predictions
    )


def test_handles_edge_case_rows(spark, insult_model):
    predictions = score_toxicity(
        documents(spark, EDGE_CASE_ROWS, clashing=True), insult_model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in predictions)


@pytest.mark.parametrize(
    "rows, predicted",
    [
        ([], 0),
        ([("a", None), ("b", 7)], 0),
        ([(None, 0), ("", 0)], 0),
        ([("a", 1), ("a", 1)], 1),
    ],
)
def test_handles_degenerate_training_data(spark, rows, predicted):
    model = train_toxicity_model(table(spark, rows))
    docs = documents(spark, [(1, "any text")])
    assert score_toxicity(docs, model).first().predicted == predicted
    assert score_toxicity(docs.where(lit(False)), model).collect() == []
