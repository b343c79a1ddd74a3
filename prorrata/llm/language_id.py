"""Language identification using averaged subword embeddings and a linear softmax classifier.

The character n-grams of a text's words are hashed to rows of an embedding table, and the mean of
those rows goes through one linear layer (Joulin et al., "Bag of tricks for efficient text
classification", 2017). Temperature scaling on a held-out set calibrates the output probabilities,
and a text is rejected when its top prediction is below a confidence threshold.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from prorrata.llm.sampling import SampleLimits, stratified_sample
from prorrata.llm.tasks import map_text_column

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 18
EMBEDDING_DIM = 16
# An odd multiplier near 2^32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# All Unicode letters are in the first four planes.
LETTER_PLANES_END = 0x40000

EPOCHS = 3
MIN_TRAINING_STEPS = 2_000
LEARNING_RATE = 0.2
CALIBRATION_STRIDE = 5
MIN_CALIBRATION_SAMPLES = 20


class SubwordFeatures(NamedTuple):
    """A text's distinct embedding indices (`rows`) and their relative frequencies (`shares`)."""

    rows: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. Its size, about 17 MB, does not depend on the corpus."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, features: SubwordFeatures) -> np.ndarray:
        return (
            features.shares @ self.embeddings.take(features.rows, axis=0) @ self.output
        )

    def predict(self, text: str, min_score: float) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether the text is rejected."""
        if not _has_letter(text):
            return UNDETERMINED, 0.0, True
        if not self.languages:
            return UNDETERMINED, 0.0, False
        probs = _softmax(
            self.logits(extract_subword_features(text)).astype(float) / self.temperature
        )
        score = float(probs.max())
        return self.languages[probs.argmax()], score, score < min_score


def train_language_model(
    labelled_docs: DataFrame, limits: SampleLimits = SampleLimits(rows=4_000)
) -> LanguageModel:
    """Train a model to predict `lang` from `text` on a sample capped by `limits`.

    Other columns are not read, and rows with no language or no letters are ignored. A fifth of the
    sample is held out for calibration, unless that is fewer than `MIN_CALIBRATION_SAMPLES` texts.
    """
    sample = (
        stratified_sample(labelled_docs, "lang", limits)
        .orderBy("label", "draw")
        .toArrow()
    )
    pairs = zip(sample["text"].to_pylist(), sample["label"].to_pylist())
    examples = [
        (extract_subword_features(text), lang)
        for text, lang in pairs
        if _has_letter(text)
    ]
    features = [subwords for subwords, _ in examples]
    languages, first_indices, labels = np.unique(
        [lang for _, lang in examples], return_index=True, return_inverse=True
    )
    holdout_mask = (
        np.arange(len(labels)) - first_indices[labels] + 1
    ) % CALIBRATION_STRIDE == 0
    if holdout_mask.sum() < MIN_CALIBRATION_SAMPLES:
        return _fit_sgd(languages.tolist(), features, labels)
    train_indices = np.flatnonzero(~holdout_mask)
    holdout_indices = np.flatnonzero(holdout_mask)
    model = _fit_sgd(
        languages.tolist(), [features[i] for i in train_indices], labels[train_indices]
    )
    logits = np.array([model.logits(features[i]) for i in holdout_indices], float)
    return replace(model, temperature=fit_temperature(logits, labels[holdout_indices]))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and `rejected` if below `min_score`.

    Predictions depend only on the text, so ids may be null or duplicated. Null texts and texts
    without letters are labelled `und` with score 0 and rejected. A model with no languages also
    labels all other texts `und`, but does not reject them. Ties are broken alphabetically. Existing
    columns with these three names are overwritten, and empty input gives empty output.
    """
    prediction = _predict_language(docs, model, min_score)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, leaving the columns unchanged."""
    return docs.where(~_predict_language(docs, model, min_score)["rejected"])


def extract_subword_features(text: str) -> SubwordFeatures:
    """Hash each word's character n-grams up to `MAX_SUBWORD_LENGTH`, including word boundaries."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    letters = _lowercase_lookup_table().take(code_points, mode="clip")
    is_letter = letters != 0
    hashes = (letters + np.uint32(1)) * HASH_MULTIPLIER
    ngram_hashes = [hashes[is_letter]]
    within_word = np.ones(len(letters), bool)
    for offset in range(1, MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes[:-1] >> np.uint32(15)) ^ hashes[:-1] ^ letters[offset:]
        ) * HASH_MULTIPLIER
        within_word = within_word[:-1]
        ngram_hashes.append(
            hashes[within_word & (is_letter[offset - 1 : -1] | is_letter[offset:])]
        )
        within_word = within_word & is_letter[offset:]
    buckets = np.concatenate(ngram_hashes) >> np.uint32(32 - BUCKET_BITS)
    rows, counts = np.unique(buckets, return_counts=True)
    return SubwordFeatures(rows, (counts / max(len(buckets), 1)).astype(np.float32))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes log loss by grid search.

    Targets are smoothed to allow for one more error than was observed, as in Platt scaling.
    Otherwise an error-free sample would drive the temperature to zero and nothing would be rejected.
    """
    n_samples, n_languages = logits.shape
    targets = (np.eye(n_languages)[labels] * n_samples + 1 / n_languages) / (
        n_samples + 1
    )
    grid = np.geomspace(1 / 32, 32, 201)
    losses = [
        -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()
        for temperature in grid
    ]
    return float(grid[np.argmin(losses)])


def _fit_sgd(
    languages: list[str], features: list[SubwordFeatures], labels: np.ndarray
) -> LanguageModel:
    """Train with SGD on one example per step, using AdaGrad step sizes for the embeddings."""
    rng = np.random.default_rng(0)
    # Unseen subwords keep zero embeddings, so an unknown script does not favour any language.
    embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
    output_weights = rng.normal(
        0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, len(languages))
    ).astype(np.float32)
    grad_sq_sums = np.full(len(embeddings), 1e-8, np.float32)
    n_steps = max(EPOCHS * len(features), MIN_TRAINING_STEPS) if features else 0
    for step, example_index in enumerate(
        rng.permutation(n_steps) % max(len(features), 1)
    ):
        lr = LEARNING_RATE * (1 - step / n_steps)
        rows, frequencies = features[example_index]
        vectors = embeddings.take(rows, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ output_weights)
        error[labels[example_index]] -= 1
        grad = output_weights @ error
        output_weights -= lr * np.outer(mean_embedding, error)
        grad_sq_sums[rows] += frequencies**2 * (grad @ grad) / EMBEDDING_DIM
        embeddings[rows] = vectors - np.outer(
            lr * frequencies / np.sqrt(grad_sq_sums[rows]), grad
        )
    return LanguageModel(languages, embeddings, output_weights)


def _predict_language(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    fields = {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}

    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = [
            broadcast_model.value.predict(text, min_score) for text in texts.to_pylist()
        ]
        return pa.array(predictions, pa.struct(fields))

    return_type = "lang_pred string, score double, rejected boolean"
    return map_text_column(docs.sparkSession, predict_batch, return_type)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@cache
def _lowercase_lookup_table() -> np.ndarray:
    """Build a code point table mapping letters and combining marks to lowercase, and others to 0."""
    characters = map(chr, range(LETTER_PLANES_END))
    lowercased = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    )
    return np.fromiter(lowercased, np.uint32)
