from __future__ import annotations

from random import Random

import numpy as np
import pytest

from prorrata.llm.language_id import (
    drop_rejected,
    fit_temperature,
    identify_languages,
    extract_subword_features,
    train_language_model,
)
from prorrata.llm.sampling import SampleLimits, stratified_sample
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, random_text


def make_labelled_docs(seed, num_docs):
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), weights=[16, 3, 1], k=num_docs)
    return [
        (i, random_text(rng, rng.randint(3, 60), lang), lang)
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, make_labelled_docs(1, 1_500)), SampleLimits(rows=300)
    )


def test_identifies_and_accepts_unseen_texts(spark, model):
    predictions = identify_languages(
        documents(spark, make_labelled_docs(2, 400)), model
    ).collect()
    assert (
        sum(row.lang_pred == row.lang and not row.rejected for row in predictions)
        >= 398
    )


def test_unknown_script_is_rejected_and_mixed_language_has_low_confidence(model):
    assert model.predict("καλημέρα σε όλους τους φίλους", 0.6)[2]
    rng = Random(3)
    aa_text = random_text(rng, 300, "aa")
    bb_text = random_text(rng, 600, "bb")
    scores = [
        model.predict(f"{aa_text} {bb_text[:size]}", 0.6)[1]
        for size in range(0, 4_000, 50)
    ]
    assert scores[0] > 0.9 and min(scores) < 0.6


def test_prediction_uses_full_text(model):
    rng = Random(4)
    assert (
        model.predict(
            random_text(rng, 3_000, "aa") + random_text(rng, 30_000, "bb"), 0.6
        )[0]
        == "bb"
    )


def test_subwords_do_not_cross_word_boundaries():
    assert len(extract_subword_features("ab").rows) == len(
        ["a", "b", "<a", "ab", "b>", "<ab", "ab>", "<ab>"]
    )
    assert (
        extract_subword_features("AB, cd!").rows.tolist()
        == extract_subword_features("cd ab").rows.tolist()
    )


def test_calibration_recovers_known_temperature():
    rng = np.random.default_rng(5)
    logits = rng.normal(0, 6, (5_000, 3))
    labels = (logits / 3 + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(logits, labels) == pytest.approx(3, rel=0.1)


def test_stratified_sample_respects_limits_and_includes_rare_labels(spark):
    docs = documents(
        spark, make_labelled_docs(6, 2_000) + [(0, "copied", "aa")] * 1_000
    )
    row_limited_sample = stratified_sample(
        docs, "lang", SampleLimits(rows=150)
    ).collect()
    assert (
        len(row_limited_sample) <= 150
        and sum(row.label == "cc" for row in row_limited_sample) > 30
    )
    byte_limited_sample = stratified_sample(
        docs, "lang", SampleLimits(rows=2_000, bytes=9_000)
    ).collect()
    assert 4_000 < sum(len(row.text.encode()) for row in byte_limited_sample) <= 9_000


def test_handles_edge_case_rows(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (9, "12 + 3", "cc")], clashing=True)
    model = train_language_model(docs)
    predictions = identify_languages(docs, model).collect()
    assert (
        model.languages == ["aa", "bb"] and len(predictions) == len(EDGE_CASE_ROWS) + 1
    )
    for row in predictions:
        if row.doc_id in (1, 2, 3, 9):
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)
        else:
            assert (row.lang_pred, row.rejected) == (row.lang or "aa", False)
    accepted_df = drop_rejected(docs, model)
    assert (
        accepted_df.columns == docs.columns
        and accepted_df.count() == len(predictions) - 4
    )


def test_handles_empty_training_set(spark):
    model = train_language_model(documents(spark, []))
    assert model.predict("some text", 0.6) == ("und", 0.0, False)
    assert identify_languages(documents(spark, []), model).collect() == []
