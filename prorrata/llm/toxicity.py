"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a text adds the dot
product of their vectors to the logit. This captures interactions that a linear model cannot, such
as an insult and a group name that are harmless separately but toxic together.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from prorrata.llm.ragged import RaggedArray, find_sorted
from prorrata.llm.sampling import SampleLimits, stratified_sample
from prorrata.llm.tasks import map_text_column, iter_text_slices
from prorrata.llm.words import LOOSE_TOKENIZER, distinct_per_row, hash_words

# Terms are words and their prefixes, so inflected forms of an insult share features.
STEM_BYTES = (4, 5, 6, 7, 8)

TRAINING_STEPS = 800
BATCH_SIZE = 512
LEARNING_RATE = 0.15
# The logit is quadratic in the vectors' sum, so they get a lower learning rate and a higher penalty.
VECTOR_PACE, VECTOR_PENALTY = 0.1, 5
# Vectors grow only through interactions and never from zero, so delay their penalty this many steps.
UNREGULARIZED_STEPS = 100
# Adam's decay rates for the first and second moments of the gradient (beta1 and beta2).
MOMENTUM, SQUARES_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class FactorizationMachine:
    """Model with a weight and a latent vector for each of the sorted 32-bit hashes in `terms`."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, based on its set of distinct terms."""
        term_hashes = _hash_terms(texts)
        term_indices = find_sorted(self.terms, term_hashes.values)
        matched_terms = RaggedArray(term_indices, term_hashes.bounds).where(
            term_indices >= 0
        )
        row_indices = matched_terms.owners

        def sum_per_text(term_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                row_indices, term_values[matched_terms.values], len(texts)
            )

        # The pairwise interactions add up to (square of the sum - sum of the squares) / 2.
        linear_part = sum_per_text(self.weights - (self.vectors**2).sum(axis=1) / 2)
        quadratic_part = sum(sum_per_text(factor) ** 2 for factor in self.vectors.T) / 2
        return pa.array(_sigmoid(self.bias + linear_part + quadratic_part))


def train_toxicity_model(
    labelled_docs: DataFrame,
    limits: SampleLimits = SampleLimits(rows=8_000),
    max_terms: int = 2_048,
    num_factors: int = 8,
    reg_param: float = 0.2,
) -> FactorizationMachine:
    """Train a model to predict `toxic` (0 or 1) from `text` alone, on a sample capped by `limits`.

    The vocabulary holds up to `max_terms` terms. Regularization (`reg_param`) keeps the parameters
    of harmless terms at zero so they do not accumulate in long texts. Rows with a null or invalid
    label are ignored. If no rows remain, the model scores every text just below 0.5.
    """
    labelled_docs = labelled_docs.select("text", col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    sample = (
        stratified_sample(labelled_docs, "toxic", limits)
        .orderBy("draw", "label")
        .toArrow()
    )
    if len(sample) == 0:
        return FactorizationMachine(
            np.zeros(0, np.uint32), -1e-6, np.zeros(0), np.zeros((0, 0))
        )
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    doc_terms = [
        terms
        for row_slice in iter_text_slices(texts)
        for terms in _hash_terms(texts[row_slice])
    ]
    terms = _select_terms(doc_terms, labels, max_terms)
    features = np.array([find_sorted(row, terms) >= 0 for row in doc_terms])

    bias, weights, vectors = _fit_with_adam(features, labels, num_factors, reg_param)
    # The sample overrepresents the minority class, so correct the bias to match the corpus prior.
    if 0 < labels.mean() < 1:
        sample_weights = sample["weight"].to_numpy()
        bias += np.log(
            sample_weights[labels == 1].min() / sample_weights[labels == 0].min()
        )
    return FactorizationMachine(terms, bias, weights, vectors)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a `score` between 0 and 1, and `predicted`, which is 1 when the score is at least 0.5.

    Scores depend only on the text, so ids may be null or duplicated. Null or empty text is scored
    from the bias alone. Existing columns with these names are replaced. Empty input returns no rows.
    """
    scored = docs.withColumn(
        "score", map_text_column(docs.sparkSession, model.scores, "double")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _hash_terms(texts: pa.Array) -> RaggedArray:
    hashes = hash_words(LOOSE_TOKENIZER.fold(texts), STEM_BYTES)
    return distinct_per_row(RaggedArray(hashes.values.astype(np.uint32), hashes.bounds))


def _select_terms(
    doc_terms: list[np.ndarray], labels: np.ndarray, max_terms: int
) -> np.ndarray:
    """Select half the terms by label correlation, and half by frequency to capture interactions."""
    terms, doc_freq = np.unique(np.concatenate(doc_terms), return_counts=True)
    excess_positives = -doc_freq * labels.mean()
    for row in compress(doc_terms, labels):
        excess_positives[np.searchsorted(terms, row)] += 1
    correlation = np.abs(excess_positives) / np.sqrt(
        (doc_freq + 2) * (len(labels) - doc_freq + 2)
    )
    top_indices = (
        np.argsort(-metric, kind="stable")[: max_terms // 2]
        for metric in (correlation, doc_freq)
    )
    return terms[np.union1d(*top_indices)]


def _fit_with_adam(
    features: np.ndarray, labels: np.ndarray, num_factors: int, reg_param: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Minimize log loss with mini-batch Adam, using a proximal step for regularization.

    The penalty is logarithmic in a parameter's magnitude and scaled by the sampling noise of its
    term's gradient. Row 0 of the parameter matrix holds the bias. Each remaining row holds a
    term's weight followed by its latent vector.
    """
    rng = np.random.default_rng(0)
    parameters = np.zeros((1 + features.shape[1], 1 + num_factors), np.float32)
    bias = parameters[0, :1]
    weights = parameters[1:, 0]
    vectors = parameters[1:, 1:]
    vectors[:] = rng.normal(0, 0.01, vectors.shape)
    grad, first_moment, second_moment = np.zeros((3, *parameters.shape), np.float32)
    lr_scale = np.array([1] + [VECTOR_PACE] * num_factors, np.float32)
    feature_means = features.mean(axis=0, dtype=np.float32)[:, None]
    grad_noise = np.sqrt(
        (feature_means * (1 - feature_means) + 2 / len(labels)) / len(labels)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch = rng.permutation(len(labels))[:BATCH_SIZE]
        x = features[batch].astype(np.float32)
        vector_sums = x @ vectors
        logits = (
            bias
            + x @ (weights - (vectors**2).sum(axis=1) / 2)
            + (vector_sums**2).sum(axis=1) / 2
        )
        error = (_sigmoid(logits) - labels[batch]).astype(np.float32) / len(batch)
        grad[0, 0], grad[1:, 0] = error.sum(), error @ x
        grad[1:, 1:] = x.T @ (error[:, None] * vector_sums) - vectors * grad[1:, :1]

        first_moment += (1 - MOMENTUM) * (grad - first_moment)
        second_moment += (1 - SQUARES_MOMENTUM) * (grad**2 - second_moment)
        grad_rms = np.sqrt(second_moment / (1 - SQUARES_MOMENTUM**step)) + 1e-6
        step_sizes = LEARNING_RATE * (1 - step / TRAINING_STEPS) * lr_scale / grad_rms
        parameters -= step_sizes * first_moment
        penalty_grad = reg_param * grad_noise / (1 + np.abs(parameters[1:]))
        penalty_grad[:, 1:] *= VECTOR_PENALTY * np.clip(
            step / UNREGULARIZED_STEPS - 1, 0, 1
        )
        shrinkage = step_sizes[1:] * penalty_grad
        parameters[1:] -= np.clip(parameters[1:], -shrinkage, shrinkage)
    return float(bias[0]), weights.astype(float), vectors.astype(float)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
