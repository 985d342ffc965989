"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., 2013) uses per-feature learning rates and keeps a weight at exactly zero until its
accumulated gradient exceeds the L1 penalty. The model is sparse and bounded by the four million hash buckets, so it is
cheap to broadcast. Scoring reads whole texts and needs no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    offsets_of,
    owners,
    concat_ranges,
    run_start_mask,
)
from retailmart.llm.frames import store
from retailmart.llm.sampling import balanced_sample
from retailmart.llm.texts import SPLIT_AT_PUNCTUATION, TokenizedTexts, make_text_udf

THRESHOLD = 0.3

_HASH_BITS = 22
_PAIR_BIT = 1 << (_HASH_BITS - 1)
# Each word is paired with the next word (a bigram) and the one after that (a skip-gram). Word prefixes are also used as
# features, so that inflected forms share weights.
_PAIR_DISTANCES = (1, 2)
_STEM_BYTES = (4, 6)
# Down-weight pairs, which are numerous and noisy. Smooth text lengths so that one word cannot dominate a short text.
_PAIR_VALUE = 0.5
_ASSUMED_WORDS = 20
# Cap term frequency so that repeating a harmless, low-weight word cannot determine the prediction.
_MAX_SHARE = 0.1
_TEXT_BATCH_SIZE = 64

# A training example: (feature indices, feature values, label).
Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer. ``alpha`` and ``beta`` control the learning rates; ``l1`` and ``l2``, regularization."""

    alpha: float = 20.0
    beta: float = 0.05
    l1: float = 0.4
    l2: float = 0.0

    def fit(
        self, examples: Iterable[Example], intercept: float
    ) -> tuple[np.ndarray, float]:
        """Run one update per example and return the dense weights and the unregularized intercept."""
        linear, squared_grads = np.zeros((2, 1 << _HASH_BITS), np.float32)
        intercept_squared_grads = 1.0
        for features, values, label in examples:
            old_sum = squared_grads[features]
            weights = self._weights(linear[features], old_sum)
            error = float(_sigmoid(weights @ values + intercept) - label)
            gradient = error * values
            squared_grads[features] = new_sum = old_sum + gradient**2
            linear[features] += (
                gradient - (np.sqrt(new_sum) - np.sqrt(old_sum)) / self.alpha * weights
            )
            intercept_squared_grads += error**2
            intercept -= error / math.sqrt(intercept_squared_grads)
        return self._weights(linear, squared_grads), intercept

    def _weights(self, linear: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        return (linear.clip(-self.l1, self.l1) - linear) / (
            (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: the nonzero weights, their feature indices, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str, max_passage_words: int = 1000) -> Column:
        """Return the probability that a text is toxic. Null and empty texts are scored on the intercept alone.

        Long texts are split into equal passages of at most ``max_passage_words`` words and get the maximum passage
        score, so that a toxic passage is not diluted by the rest.
        """
        broadcast_weights = SparkSession.active().sparkContext.broadcast(
            (self.features, self.weights)
        )
        intercept = self.intercept

        def predict_proba(texts: pa.Array) -> pa.Array:
            weights = np.zeros(1 << _HASH_BITS, np.float32)
            weights.put(*broadcast_weights.value)
            words = TokenizedTexts(texts, SPLIT_AT_PUNCTUATION)
            num_passages = np.maximum(-(-words.counts // max_passage_words), 1)
            text_idx = owners(num_passages)
            position = concat_ranges(np.zeros_like(num_passages), num_passages)
            passage_idx, features, values = _extract_features(
                words, (words.counts[text_idx] + position) // num_passages[text_idx]
            )
            logits = (
                np.bincount(passage_idx, weights[features] * values, len(text_idx))
                + intercept
            )
            return pa.array(
                _sigmoid(np.maximum.reduceat(logits, offsets_of(num_passages)[:-1]))
            )

        return make_text_udf(predict_proba, "double")(text)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_bytes: int = 64 << 20,
    steps: int = 30_000,
    max_epochs: int = 20,
    optimizer: Ftrl | None = None,
) -> ToxicityModel:
    """Train a model on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Training uses the full texts of at most ``sample_rows`` documents, half of them toxic if enough are available. The
    longest are dropped to keep the sample within ``sample_bytes``. The intercept is corrected for the class balancing.
    Shuffled epochs run until ``steps`` examples have been seen or ``max_epochs`` is reached.

    Null labels and labels without a document are ignored, and a document with conflicting labels counts as toxic. With
    no labels, every text scores 0.1. Other columns are ignored.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max("toxic") != 0).cast("int").alias("label")
    )
    sampled_labels = balanced_sample(
        store(doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")),
        sample_rows,
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels.select("doc_id", "label")), "doc_id"
    )
    sample = _collect_within_byte_limit(
        store(labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))),
        sample_bytes,
    )

    num_toxic = int(sample["label"].to_numpy().sum())
    examples = _iter_examples(
        sample, min(max_epochs, math.ceil(steps / max(len(sample), 1)))
    )
    weights, intercept = (optimizer or Ftrl()).fit(
        examples, math.log((num_toxic + 0.1) / (len(sample) - num_toxic + 0.9))
    )
    class_weights = dict(
        sampled_labels.select("label", "stands_for").distinct().collect()
    )
    features = np.flatnonzero(weights)
    return ToxicityModel(
        features,
        weights[features],
        intercept + math.log(class_weights.get(1, 1) / class_weights.get(0, 1)),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the columns ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0)."""
    scored = documents.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return documents.filter(model.score("text") < threshold)


def _collect_within_byte_limit(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the sample to the driver, dropping the longest texts as needed to stay within ``max_bytes``."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    sizes = np.sort(sample.select(size).toArrow()[0].to_numpy())
    over_limit = sizes[np.cumsum(sizes) > max_bytes]
    return (
        (sample.filter(size < int(over_limit[0])) if len(over_limit) else sample)
        .toArrow()
        .sort_by("doc_id")
    )


def _iter_examples(sample: pa.Table, epochs: int) -> Iterator[Example]:
    rng = np.random.default_rng(0)
    labels = sample["label"].to_numpy()
    for _ in range(epochs):
        shuffled_idx = rng.permutation(len(sample))
        for start in range(0, len(shuffled_idx), _TEXT_BATCH_SIZE):
            batch_idx = shuffled_idx[start : start + _TEXT_BATCH_SIZE]
            words = TokenizedTexts(
                sample["text"].take(batch_idx).combine_chunks(), SPLIT_AT_PUNCTUATION
            )
            text_idx, features, values = _extract_features(words, words.counts)
            boundaries = np.searchsorted(text_idx, np.arange(1, len(batch_idx)))
            yield from zip(
                np.split(features, boundaries),
                np.split(values, boundaries),
                labels[batch_idx],
                strict=True,
            )


def _extract_features(
    words: TokenizedTexts, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (passage index, feature index, value) arrays for consecutive passages of ``lengths`` words.

    Values are the square root of the length-normalized term frequency.
    """
    hashes = words.hashes()
    passages = owners(lengths).view(np.uint64) << _HASH_BITS
    shift = 65 - _HASH_BITS
    keys = [passages | hashes >> shift]
    for word_idx, stem_hashes in map(words.stems, _STEM_BYTES):
        keys.append(passages[word_idx] | stem_hashes >> shift)
    for distance in _PAIR_DISTANCES:
        pairs = (
            mix64(hashes[:-distance] * GOLDEN_RATIO_64 + hashes[distance:] + distance)
            >> shift
            | _PAIR_BIT
        )
        keys.append(
            (passages[distance:] | pairs)[passages[distance:] == passages[:-distance]]
        )
    keys = np.sort(np.concatenate(keys).view(np.int64))
    run_starts = np.flatnonzero(run_start_mask(keys))
    passages = keys[run_starts] >> _HASH_BITS
    features = keys[run_starts] & ((1 << _HASH_BITS) - 1)
    term_freqs = np.minimum(
        np.diff(run_starts, append=len(keys)) / (lengths + _ASSUMED_WORDS)[passages],
        _MAX_SHARE,
    )
    return (
        passages,
        features,
        (np.sqrt(term_freqs) * np.where(features & _PAIR_BIT, _PAIR_VALUE, 1)).astype(
            np.float32
        ),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
