"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's exemplar text.
Encoding a pointer to a phrase costs the logarithm of the exemplar's length, so the phrase count
times that cost estimates the text's cross entropy with the language. The language with the lowest
cost is predicted.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicworks.llm.arrays import reduce_slices, lengths_to_offsets
from topicworks.llm.automaton import SuffixAutomaton
from topicworks.llm.frames import hash_to_uniform
from topicworks.llm.tasks import make_text_udf
from topicworks.llm.texts import Texts

UNDETERMINED = "und"
# Maximum total exemplar size across all languages. Bounds the automata's memory on each worker.
MAX_MODEL_BYTES = 1 << 19
MAX_LANGUAGES = 512

_LETTER_PATTERN = r"\p{L}"
# Appended to each text. Always parses as a separate phrase, since UTF-8 never uses this byte.
_END_MARKER = b"\xff"


@dataclass(frozen=True)
class LanguageModel:
    """Exemplar texts keyed by language. Each worker builds the suffix automata from them once."""

    exemplars: dict[str, bytes]

    def identify(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct of the most likely `lang` and its normalized probability, `score`.

        Ties go to the language that sorts first. Returns `und` with a score of 0 if the text is
        null or has no letters, or if the model has no languages.
        """
        identify_udf = make_text_udf(spark, self, "struct<lang string, score double>")
        return identify_udf(F.make_valid_utf8(text))

    def __call__(self, texts: pa.Array) -> pa.Array:
        languages = pa.array([*self.exemplars, UNDETERMINED])
        lang_ids = np.full(len(texts), len(self.exemplars))
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        if self.exemplars and len(valid_rows):
            pointer_bits = np.log2([len(text) + 1 for text in self.exemplars.values()])
            costs = self.count_phrases(texts.take(valid_rows)) * (
                pointer_bits / pointer_bits.mean()
            )
            lang_ids[valid_rows] = costs.argmin(axis=1)
            scores[valid_rows] = 1 / np.exp(
                costs.min(axis=1, keepdims=True) - costs
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [languages.take(lang_ids), scores], ["lang", "score"]
        )

    def count_phrases(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of phrase counts with one row per text and one column per language."""
        terminated = [text + _END_MARKER for text in _normalize_texts(texts)]
        joined = b"".join(terminated)
        offsets = lengths_to_offsets(np.array([len(text) for text in terminated]))
        counts = [
            reduce_slices(automaton.phrase_starts(joined), offsets)
            for automaton in self._automata
        ]
        return np.column_stack(counts) - 1

    @cached_property
    def _automata(self) -> list[SuffixAutomaton]:
        return list(map(SuffixAutomaton, self.exemplars.values()))


def train_language_model(
    docs: DataFrame, *, sample_docs: int = 256, exemplar_bytes: int = 1 << 16
) -> LanguageModel:
    """Build an exemplar for each `lang` from a hash-based sample of about `sample_docs` texts.

    Each exemplar is capped at `exemplar_bytes`, or less if needed to keep the total within
    `MAX_MODEL_BYTES`. Rows with a null language or no letters are skipped, and identical texts are
    deduplicated.
    """
    labelled_df = docs.select("lang", F.make_valid_utf8("text").alias("text"))
    labelled_df = labelled_df.where(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    )
    labelled_df = labelled_df.withColumn("draw", hash_to_uniform("text"))
    cutoff = F.greatest(sample_docs / F.approx_count_distinct("draw"), F.min("draw"))
    cutoffs_df = labelled_df.groupBy("lang").agg(cutoff.alias("cutoff"))
    cutoffs = cutoffs_df.limit(MAX_LANGUAGES + 1).toArrow()
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    if not cutoffs:
        return LanguageModel({})

    max_bytes = min(exemplar_bytes, MAX_MODEL_BYTES // len(cutoffs))
    text_bytes = F.octet_length("text")
    # Sort very long texts last so that each exemplar covers many documents.
    sort_key = F.struct(text_bytes > max_bytes // 16, "draw").alias("place")
    sample = (
        labelled_df.join(
            F.broadcast(docs.sparkSession.createDataFrame(cutoffs)), "lang"
        )
        .where(F.col("draw") <= F.col("cutoff"))
        .select("lang", sort_key, F.left("text", F.lit(max_bytes)).alias("text"))
        .distinct()
        .withColumn(
            "filled",
            F.sum(text_bytes).over(Window.partitionBy("lang").orderBy("place"))
            - text_bytes,
        )
        .where(F.col("filled") < 2 * max_bytes)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "text")))["text"].alias(
                "texts"
            )
        )
        .select("lang", F.array_join("texts", " ").alias("text"))
        .toArrow()
        .sort_by("lang")
    )
    exemplars = [
        _dedup_consecutive_words(text)[:max_bytes]
        for text in _normalize_texts(sample["text"])
    ]
    return LanguageModel(dict(zip(sample["lang"].to_pylist(), exemplars, strict=True)))


def _normalize_texts(column: pa.Array) -> list[bytes]:
    """Lowercase each text and collapse each run of non-letter ASCII characters to one space."""
    texts = Texts.of(pc.utf8_lower(column))
    is_letter = (texts.data >= 0x80) | (
        (texts.data >= ord("a")) & (texts.data <= ord("z"))
    )
    keep_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    normalized = (
        np.where(is_letter, texts.data, np.uint8(ord(" "))).take(keep_indices).tobytes()
    )
    starts, ends = np.searchsorted(
        keep_indices, [texts.starts, texts.ends + 1]
    ).tolist()
    return [
        b" " + normalized[start:end] for start, end in zip(starts, ends, strict=True)
    ]


def _dedup_consecutive_words(text: bytes) -> bytes:
    """Remove consecutive duplicate words, which would waste space in an exemplar."""
    return b" ".join(word for word, _ in groupby(text.split(b" ")))
