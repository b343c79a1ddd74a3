from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from prorrata.llm.domain_classifier import (
    predict_domain_posteriors,
    train_domain_classifier,
)
from prorrata.llm.mixing import MixtureConfig, resample_corpus, compute_mixing_rates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    random_text,
)
from tests.llm.plain import expected_tokens


def make_corpus(seed, num_docs):
    rng = Random(seed)
    for doc_id in range(num_docs):
        (language,) = rng.choices(list(SYLLABLES), weights=[7, 2, 1])
        (source,) = rng.choices(["web", "books", None], weights=[6, 3, 1])
        yield doc_id, random_text(rng, rng.randint(1, 40), language), language, source


def train_classifier_on_lang(docs):
    return train_domain_classifier(docs.withColumn("domain", col("lang")))


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, make_corpus(1, 2_000))


@pytest.fixture(scope="module")
def classifier(spark):
    return train_classifier_on_lang(documents(spark, make_corpus(2, 600)))


def test_posteriors_are_accurate_for_unseen_texts_and_soft_for_mixed_texts(
    spark, classifier
):
    rows = [*make_corpus(3, 200), (-1, "ka str lo ung ber", None, None)]
    predictions = collect_by_id(
        predict_domain_posteriors(documents(spark, rows), classifier)
    )
    predicted_domains = {
        i: classifier.domains[p.index(max(p))] for i, (_, p) in predictions.items()
    }
    assert sum(predicted_domains[i] == language for i, _, language, _ in rows) >= 195
    assert all(predictions[i][0] == len(text.split()) for i, text, _, _ in rows)
    assert min(predictions[-1][1][:2]) > 0.1 and sum(
        predictions[-1][1]
    ) == pytest.approx(1)


def test_expected_token_counts_match_targets(docs, classifier, without_python):
    config = MixtureConfig(
        {"aa": 2, "bb": 2, "cc": 1}, {"web": 1, "books": 1}, tokens=20_000
    )
    rates = compute_mixing_rates(docs, classifier, config).collect()
    targets = {
        "aa": 8_000,
        "bb": 8_000,
        "cc": 4_000,
        "web": 10_000,
        "books": 10_000,
        None: 0,
    }
    assert expected_tokens(rates) == pytest.approx(targets, rel=0.002, abs=10)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rates)
    assert sum(row.copies * row.n_tokens for row in rates) == pytest.approx(
        20_000, rel=0.05
    )


def test_meets_per_source_targets_with_high_source_cardinality(
    spark, classifier, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (i, text, lang, f"site{i // 3}" if i % 3 else None)
        for i, text, lang, _ in make_corpus(4, 7_500)
    ]
    source_tokens = Counter()
    for _, text, _, source in rows:
        source_tokens[source] += len(text.split())
    tokens_per_weight = source_tokens.total() / sum(
        count**0.9 for count in source_tokens.values()
    )
    rates_df = compute_mixing_rates(
        documents(spark, rows), classifier, MixtureConfig(smoothing=0.9)
    )
    token_totals = expected_tokens(rates_df.collect())
    targets = {
        source: count**0.9 * tokens_per_weight
        for source, count in source_tokens.items()
    }
    assert {source: token_totals[source] for source in source_tokens} == pytest.approx(
        targets, rel=0.002
    )


def test_retains_rarest_group_when_upsampling_is_disabled(docs, classifier):
    resampled_rows = resample_corpus(
        docs, classifier, MixtureConfig(max_rate=1.0)
    ).collect()
    before, after = (
        Counter(row.lang for row in rows) for rows in (docs.collect(), resampled_rows)
    )
    assert len({row.doc_id for row in resampled_rows}) == len(resampled_rows)
    assert after["cc"] > 0.9 * before["cc"] and after["aa"] < 0.7 * before["aa"]


@pytest.mark.parametrize("max_rate, share", [(1.0, 0.75), (4.0, 1.0)])
def test_tiny_source_has_negligible_effect_on_mixture(
    spark, docs, classifier, max_rate, share
):
    tiny_source_df = documents(spark, [(-1, random_text(Random(5), 10), "aa", "wbe")])
    before, after = (
        expected_tokens(
            compute_mixing_rates(
                df, classifier, MixtureConfig(max_rate=max_rate)
            ).collect()
        )
        for df in (docs, docs.union(tiny_source_df))
    )
    assert after.pop("wbe") == pytest.approx(10 * max_rate, rel=0.01)
    assert after == pytest.approx(before, rel=0.01)
    total_tokens = sum(len(row.text.split()) for row in docs.collect())
    assert after["web"] + after["books"] + after[None] == pytest.approx(
        share * total_tokens, rel=0.01
    )


def test_redistributes_domain_shortfall_by_weight(docs, classifier, caplog):
    config = MixtureConfig({"aa": 3, "bb": 1, "cc": 20}, max_rate=2.0)
    rates = compute_mixing_rates(docs, classifier, config).collect()
    capped_tokens = 2 * sum(row.n_tokens * row.posteriors["cc"] for row in rates)
    remaining = sum(row.n_tokens for row in rates) - capped_tokens
    token_totals = expected_tokens(rates)
    targets = {"aa": remaining * 3 / 4, "bb": remaining / 4, "cc": capped_tokens}
    assert {domain: token_totals[domain] for domain in targets} == pytest.approx(
        targets, rel=0.01
    )
    assert "1 of the domains cannot fill" in caplog.text


def test_infeasible_targets_cap_rates_and_log_warning(docs, classifier, caplog):
    rates = compute_mixing_rates(
        docs, classifier, MixtureConfig(max_rate=2.0, tokens=10**7)
    ).collect()
    assert {row.rate for row in rates} == {2.0}
    assert "not met" in caplog.text


def test_handles_edge_case_rows(spark, without_python):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    classifier = train_classifier_on_lang(docs)
    config = MixtureConfig(smoothing=1.0, max_rate=2.0, tokens=10**6)
    rates = collect_by_id(
        compute_mixing_rates(docs, classifier, config).select(
            "doc_id", "n_tokens", "copies"
        )
    )
    token_counts = {i: len(text.split()) for i, text in EDGE_CASE_TEXTS.items()}
    assert rates == {i: (count, 2 if count else 0) for i, count in token_counts.items()}
    resampled_df = resample_corpus(docs, classifier, config)
    assert resampled_df.columns == docs.columns and resampled_df.count() == 2 * (
        len(EDGE_CASE_TEXTS) - 3
    )


def test_handles_empty_input_and_classifier_without_labels(spark):
    empty_df = documents(spark, [])
    classifier = train_classifier_on_lang(empty_df)
    assert compute_mixing_rates(empty_df, classifier).collect() == []
    row = compute_mixing_rates(documents(spark, [(1, "a b")]), classifier).first()
    assert (row.posteriors, row.rate, row.copies) == ({"all": 1.0}, 1.0, 1)


def test_invalid_weights_raise_value_error():
    for weights in ({}, {"aa": 0}, {"aa": 1, "bb": -1}):
        with pytest.raises(ValueError):
            MixtureConfig(domains=weights)
