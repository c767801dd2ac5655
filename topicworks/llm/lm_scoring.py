"""Text scoring with a log-bilinear language model and an add-one smoothed unigram baseline.

A word's probability is the model's probability of its symbol given the previous two, times the
word's add-one smoothed probability within that symbol, computed from exact counts (see
`vocabulary`). For any context, these sum to one over all counted words plus one unseen word per
spelling class.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.llm.arrays import reduce_slices, to_list_array
from topicworks.llm.log_bilinear import LogBilinear
from topicworks.llm.tasks import Batches, map_batches, map_texts, slice_batches
from topicworks.llm.vocabulary import Tokens, Vocabulary, build_vocabulary, count_words
from topicworks.sources.scratch import materialize

MAX_WARM_UP_PASSES = 20

_PARTIAL_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_symbols double, "
    "rare_words array<bigint>"
)


@dataclass(frozen=True)
class TextModel:
    """A trained model. Only `counts` grows with the corpus, so it is kept as a DataFrame."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: LogBilinear


def train_text_model(
    docs: DataFrame,
    *,
    common_words: int = 1 << 19,
    warm_up_tokens: int = 1 << 21,
    seed: int = 0
) -> TextModel:
    """Count words and train on every token in `text`, including duplicate rows.

    A single task first runs a warm-up on about `warm_up_tokens` tokens. Every partition then
    continues from that model, which keeps their parameters close enough to average. Null texts are
    treated as empty. With no input rows, all symbols are equally likely.
    """
    counts_df = count_words(docs)
    vocabulary = build_vocabulary(counts_df, common_words)
    network = LogBilinear.untrained(vocabulary.masses / vocabulary.masses.sum(), seed)
    if vocabulary.tokens:
        texts_df = docs.select("text")
        warm_up_ratio = warm_up_tokens / vocabulary.tokens
        sample_df = texts_df.sample(min(warm_up_ratio, 1.0), seed).repartition(1)
        sample_df = sample_df.sortWithinPartitions(F.xxhash64("text"))
        epochs = min(math.ceil(warm_up_ratio), MAX_WARM_UP_PASSES)
        squared_grads = np.ones_like(network.parameters)
        network, squared_grads = _train(
            sample_df, vocabulary, network, squared_grads, epochs, seed
        )
        network, _ = _train(texts_df, vocabulary, network, squared_grads, 1, seed)
    return TextModel(counts_df, vocabulary, network)


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    Both scores are log10 probabilities. A null or empty text is scored as just the end token. Rows
    with null or duplicate ids are preserved, other columns are ignored, and empty input gives empty
    output. Counts for common words are broadcast; the rest are looked up with a join, so no word
    that was frequent in training becomes a hot key.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.network)
    )
    texts_df = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    partial_df = map_texts(
        texts_df,
        lambda batch: _score_batch(batch, *broadcast_model.value),
        _PARTIAL_SCHEMA,
    )
    partial_df = materialize(
        partial_df.withColumn("number", F.monotonically_increasing_id())
    )
    rare_stats_df = (
        partial_df.select("number", F.explode("rare_words").alias("word"))
        .join(model.counts, "word")
        .groupBy("number")
        .agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + 1)).alias("logs"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("logs")
    log_total = math.log10(model.vocabulary.tokens + model.vocabulary.distinct + 1)
    return partial_df.join(rare_stats_df, "number", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_symbols")).alias("score"),
    )


def _train(
    texts_df: DataFrame,
    vocabulary: Vocabulary,
    initial_network: LogBilinear,
    squared_grads: np.ndarray,
    epochs: int,
    seed: int,
) -> tuple[LogBilinear, np.ndarray]:
    """Train a model replica on each partition and average the replicas, weighted by token count."""
    broadcast_state = texts_df.sparkSession.sparkContext.broadcast(
        (vocabulary, initial_network, squared_grads)
    )

    def train_partition(batches: Batches) -> Batches:
        vocab, network, local_squared_grads = broadcast_state.value
        network = replace(network, parameters=network.parameters.copy())
        local_squared_grads = local_squared_grads.copy()
        rng, num_tokens = np.random.default_rng(seed), 0
        for batch in slice_batches(batches):
            tokens = Tokens.of(batch["text"])
            examples = _build_trigram_examples(
                vocab.look_up(tokens)[0], tokens.offsets, len(vocab.masses)
            )
            for _ in range(epochs):
                network.learn(examples, local_squared_grads, rng)
            num_tokens += len(examples)
        if num_tokens:
            columns = (
                np.arange(len(local_squared_grads)),
                np.full(len(local_squared_grads), num_tokens),
                network.parameters,
                local_squared_grads,
            )
            yield pa.record_batch(
                list(columns), names=["index", "tokens", "value", "square"]
            )

    def weighted_mean(name: str):
        return (F.sum(F.col(name) * F.col("tokens")) / F.sum("tokens")).alias(name)

    means = (
        map_batches(
            texts_df,
            train_partition,
            "index bigint, tokens bigint, value float, square float",
        )
        .groupBy("index")
        .agg(weighted_mean("value"), weighted_mean("square"))
        .toArrow()
        .sort_by("index")
    )
    if not means:
        return initial_network, squared_grads
    parameters, squared_grads = (
        means[name].to_numpy().astype("f4") for name in ("value", "square")
    )
    return replace(initial_network, parameters=parameters), squared_grads


def _build_trigram_examples(
    symbols: np.ndarray, offsets: np.ndarray, bos_symbol: int
) -> np.ndarray:
    """Return the trigram ending at each symbol, left-padding each text with `bos_symbol`."""
    prev1 = np.roll(symbols, 1)
    prev1[offsets[:-1]] = bos_symbol
    prev2 = np.roll(prev1, 1)
    prev2[offsets[:-1]] = bos_symbol
    return np.column_stack([prev2, prev1, symbols])


def _score_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, network: LogBilinear
) -> dict:
    """Compute partial scores and list the rare words whose counts still need to be joined."""
    tokens = Tokens.of(batch["text"])
    symbols, counts = vocabulary.look_up(tokens)
    log_probs = network.log_probabilities(
        _build_trigram_examples(symbols, tokens.offsets, len(vocabulary.masses))
    )
    log_symbols = log_probs / math.log(10) - np.log10(vocabulary.masses).take(symbols)
    rare_indices = np.flatnonzero(counts == 0)
    rare_offsets = np.searchsorted(rare_indices, tokens.offsets)
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(tokens.offsets),
        "n_known": np.diff(tokens.offsets - rare_offsets),
        "log_counts": reduce_slices(np.log10(counts + 1), tokens.offsets),
        "log_symbols": reduce_slices(log_symbols, tokens.offsets),
        "rare_words": to_list_array(
            tokens.hashes[tokens.codes[rare_indices]], rare_offsets
        ),
    }
