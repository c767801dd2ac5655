"""Corpus word counts and the fixed symbol vocabulary used to encode words for a model.

The most frequent words get dedicated symbols. All other words, including unseen ones, map to a
spelling class based on their prefix and suffix. Words are identified by their 64-bit hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.llm.arrays import factorize, search_sorted, mix64
from topicworks.llm.tasks import map_texts
from topicworks.llm.texts import Texts
from topicworks.sources.scratch import materialize

SPELLING_CLASSES = 1024
MAX_DEDICATED_SYMBOLS = 512
# Larger batches contain more repeated words, so pre-aggregation emits fewer rows overall.
COUNT_BYTES = 4 << 20


@dataclass(frozen=True)
class Tokens:
    """ASCII-lowercased word tokens for a batch of texts, with an end token after each text."""

    # Hash and spelling class of each distinct token; both are 0 for the end token.
    hashes: np.ndarray
    classes: np.ndarray
    # Each token's index into the arrays above, and the start offset of each text's tokens.
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Texts.of(texts, lower=True).words()
        codes, hashes = factorize(words.hashes())
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        starts = words.starts[word_indices]
        lengths = words.lengths[word_indices]
        first, second, last = words.data[
            [starts, starts + (lengths > 1), starts + lengths - 1]
        ]
        affix_hashes = mix64((first.astype(np.uint64) << 8 | second) << 8 | last)
        classes = 1 + (affix_hashes % (SPELLING_CLASSES - 1)).view(np.int64)
        return cls(
            np.append(hashes.view(np.int64), 0),
            np.append(classes, 0),
            np.insert(codes, words.offsets[1:], len(hashes)),
            words.offsets + np.arange(len(words.offsets)),
        )


@dataclass(frozen=True)
class Vocabulary:
    """A bounded-size summary of the word counts that is sent to every task."""

    tokens: int
    distinct: int
    # Hashes, counts and symbols of the common words, sorted by hash.
    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    # Sum of add-one smoothed word counts per symbol. Spelling classes add one for unseen words.
    masses: np.ndarray

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 unless it is a common word."""
        order = np.argsort(tokens.hashes)
        indices, is_common = search_sorted(self.hashes, tokens.hashes[order])
        symbols = tokens.classes.copy()
        counts = np.zeros(len(order), np.int64)
        symbols[order[is_common]] = self.symbols[indices[is_common]]
        counts[order[is_common]] = self.counts[indices[is_common]]
        return symbols.take(tokens.codes), counts.take(tokens.codes)


def count_words(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each distinct `word`, its spelling `class` and `count`."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        tokens = Tokens.of(batch["text"])
        return {
            "word": tokens.hashes,
            "class": tokens.classes,
            "count": np.bincount(tokens.codes),
        }

    schema = "word bigint, class bigint, count bigint"
    counts = map_texts(docs.select("text"), count_batch, schema, COUNT_BYTES)
    return materialize(
        counts.groupBy("word", "class").agg(F.sum("count").alias("count"))
    )


def build_vocabulary(counts: DataFrame, max_common_words: int) -> Vocabulary:
    """Build a vocabulary with corpus totals and counts for up to `max_common_words` top words."""
    bit_length = F.length(F.bin("count")).alias("octave")
    # At most one row per spelling class and power-of-two frequency bucket.
    summary = (
        counts.groupBy("class", bit_length)
        .agg(F.count("*").alias("words"), F.sum("count").alias("tokens"))
        .toArrow()
    )
    classes, bit_lengths, words, tokens = (
        column.to_numpy() for column in summary.columns
    )
    words_at_or_above = np.cumsum(np.bincount(bit_lengths, words, 65)[::-1])[::-1]
    min_bit_length = int(np.argmax(words_at_or_above <= max_common_words))
    common = counts.where(bit_length >= min_bit_length).toArrow().sort_by("word")
    hashes, symbols, frequencies = (
        column.to_numpy().copy() for column in common.columns
    )

    top_indices = np.lexsort((hashes, -frequencies))[:MAX_DEDICATED_SYMBOLS]
    masses = 1 + np.bincount(classes, words + tokens, SPELLING_CLASSES)
    masses -= np.bincount(
        symbols[top_indices], frequencies[top_indices] + 1, SPELLING_CLASSES
    )
    symbols[top_indices] = SPELLING_CLASSES + np.arange(len(top_indices))
    masses = np.append(masses, frequencies[top_indices] + 1)
    return Vocabulary(
        int(tokens.sum()), int(words.sum()), hashes, frequencies, symbols, masses
    )
