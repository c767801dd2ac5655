"""Text quality classifier using logistic regression on hashed word n-grams.

Training uses FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013), whose L1 penalty leaves most weights at exactly zero. Scoring uses sparse dot products.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.llm.arrays import reduce_slices, mix64, offsets_to_slice_ids
from topicworks.llm.frames import hash_to_uniform
from topicworks.llm.tasks import Batches, map_batches, slice_batches, make_text_udf
from topicworks.llm.texts import Spans, Texts, hash_ngrams

FEATURE_BITS = 20
NGRAM_WIDTHS = (1, 2)
# Minimum score for a text to pass the quality filter.
THRESHOLD = 0.7
# Small training sets run for multiple epochs, capped at MAX_PASSES, to reach this many updates.
MIN_UPDATES = 16_000
MAX_PASSES = 50

# Maps bytes to word-shape classes: uppercase to "A", lowercase and non-ASCII to "a", digits to "0".
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1] = _BYTE_SHAPE_TABLE[0x80:] = ord("a")
_BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class Features:
    """One L2-normalised sparse vector per text: square roots of relative n-gram frequencies."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Features":
        """Extract n-grams of words and of word shapes, which generalise to unseen words."""
        words = Texts.of(texts).words()
        hashes, keys = words.hashes(), []
        for token_hashes in (hashes, _hash_word_shapes(words, hashes)):
            for width in NGRAM_WIDTHS:
                ngrams, offsets = hash_ngrams(token_hashes, words.offsets, width)
                indices = (ngrams >> (64 - FEATURE_BITS)).view(np.int64)
                keys.append(offsets_to_slice_ids(offsets) << FEATURE_BITS | indices)
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        offsets = np.searchsorted(
            unique_keys, np.arange(len(texts) + 1) << FEATURE_BITS
        )
        totals = np.repeat(reduce_slices(counts, offsets), np.diff(offsets))
        return cls(
            unique_keys & ((1 << FEATURE_BITS) - 1), np.sqrt(counts / totals), offsets
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per feature, followed by the intercept."""

    weights: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        features = Features.of(texts)
        products = self.weights.take(features.indices) * features.values
        return pa.array(
            _sigmoid(reduce_slices(products, features.offsets) + self.weights[-1])
        )

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability of label 1. Null or blank texts use only the intercept."""
        return make_text_udf(spark, self, "double")(text)


class FtrlOptimizer:
    """Follow-the-regularised-leader (FTRL) optimizer with per-coordinate learning rates."""

    def __init__(
        self, size: int, rate: float = 2.0, l1: float = 0.02, l2: float = 0.01
    ):
        self._rate, self._l1, self._l2 = rate, l1, l2
        self._pull = np.zeros(size)
        self._squared_gradients = np.zeros(size)

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        linear = self._pull[indices]
        quadratic = (
            1 + np.sqrt(self._squared_gradients[indices])
        ) / self._rate + self._l2
        return (np.clip(linear, -self._l1, self._l1) - linear) / quadratic

    def learn(self, indices: np.ndarray, values: np.ndarray, label: float) -> None:
        """Apply a logistic loss update for one example. `indices` must be unique."""
        weights = self.weights(indices)
        old_sum = self._squared_gradients[indices]
        grad = (_sigmoid(weights @ values) - label) * values
        new_sum = old_sum + grad**2
        self._pull[indices] += (
            grad - (np.sqrt(new_sum) - np.sqrt(old_sum)) / self._rate * weights
        )
        self._squared_gradients[indices] = new_sum


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 20_000,
) -> QualityModel:
    """Train a text classifier on a binary column of `labels`, joined to `docs` on `doc_id`.

    Up to `max_examples` labelled documents are sampled by id hash and streamed through a single
    task in a fixed order, so training is deterministic. Null ids and labels are skipped.
    Duplicate ids use the mean label and the lexicographically smallest text. With no training
    examples, all weights are zero and every text scores 0.5.
    """
    labelled = (
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .dropna()
    )
    # Downsample first, or every partition would send its own `max_examples` rows to the sort.
    downsampled = labelled.where(
        hash_to_uniform("doc_id") * labelled.count() < 2 * max_examples
    )
    sample = (
        downsampled.orderBy(hash_to_uniform("doc_id"), "doc_id")
        .limit(max_examples)
        .toArrow()
    )
    weights = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    if sample:
        num_epochs = min(math.ceil(MIN_UPDATES / len(sample)), MAX_PASSES)
        examples = (
            docs.select("doc_id", "text")
            .join(F.broadcast(docs.sparkSession.createDataFrame(sample)), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
            .withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(num_epochs))))
            .repartition(1)
            .sortWithinPartitions("pass", F.xxhash64("doc_id", "pass"))
        )
        fitted = map_batches(examples, _fit, "feature bigint, weight double").toArrow()
        weights[fitted["feature"].to_numpy()] = fitted["weight"].to_numpy()
    return QualityModel(weights)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring at least `threshold`, unchanged, or all rows if every weight is zero."""
    return (
        docs.where(model.score(docs.sparkSession) >= threshold)
        if model.weights.any()
        else docs
    )


def _fit(batches: Batches) -> Batches:
    intercept_index = 1 << FEATURE_BITS
    optimizer = FtrlOptimizer(intercept_index + 1)
    for batch in slice_batches(batches):
        features = Features.of(batch["text"])
        bounds = pairwise(features.offsets.tolist())
        for (start, end), label in zip(bounds, batch["label"].to_pylist(), strict=True):
            indices = np.append(features.indices[start:end], intercept_index)
            optimizer.learn(indices, np.append(features.values[start:end], 1.0), label)
    weights = optimizer.weights()
    yield pa.record_batch(
        {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
    )


def _hash_word_shapes(words: Spans, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last byte classes and whether it repeats the previous word."""
    is_repeat = hashes == np.roll(hashes, 1)
    is_repeat[words.offsets[words.offsets < len(hashes)]] = False
    first = words.data[words.starts]
    last = words.data[words.starts + words.lengths - 1]
    return mix64(
        _BYTE_SHAPE_TABLE.take(first) << 16
        | _BYTE_SHAPE_TABLE.take(last) << 8
        | is_repeat
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
