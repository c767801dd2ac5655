"""Queries that run each operator with production settings on a data directory's full tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.llm import quality
from topicworks.llm.jaccard import jaccard_components
from topicworks.llm.language import train_language_model
from topicworks.llm.line_dedup import dedup_lines
from topicworks.llm.lm_scoring import score_texts, train_text_model
from topicworks.llm.mixing import mix_sources, round_robin_weights, with_word_counts
from topicworks.llm.packing import tokenize_and_split, pack_pieces
from topicworks.llm.parity_sketch import SimilarityConfig
from topicworks.llm.token_store import read_documents, write_token_store
from topicworks.llm.top_k import quantize, top_inner_products
from topicworks.sources.scratch import materialize, scratch_folder
from topicworks.sources.topics import table_path

SEQUENCE_TOKENS = 2048


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 90% Jaccard similarity of 3-word shingles."""
    docs = _read(spark, data_dir, "documents")
    return jaccard_components(docs, SimilarityConfig(shingle_words=3, percent=90))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus, returning each text and its removed runs."""
    return dedup_lines(_read(spark, data_dir, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position."""
    return training_sequences(_read(spark, data_dir, "documents"), keep_ids=False)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, then read back their offsets and checksums."""
    store_path = f"{scratch_folder(spark, 'tokens')}/store"
    docs = _read(spark, data_dir, "documents")
    write_token_store(docs, store_path, _tokenizer("word_bpe_49k.json"), end_id=1)
    return _with_checksum(read_documents(spark, store_path)).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    score = quality_model(spark, data_dir).score(spark).alias("score")
    return (
        _read(spark, data_dir, "documents")
        .select("doc_id", _is_quality_holdout(), score)
        .withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from the exemplars."""
    docs = _read(spark, data_dir, "documents")
    held_out = _is_in_fold(folds=3, fold=1)
    prediction = (
        train_language_model(docs.where(~held_out)).identify(spark).alias("found")
    )
    return docs.select("doc_id", held_out, prediction).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th vector, excluding itself."""
    vector = quantize(F.col("embedding"), scale=256).alias("vector")
    vectors = _read(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability, holding out a seventh of the texts from training."""
    docs = _read(spark, data_dir, "documents")
    held_out = _is_in_fold(folds=7, fold=2)
    model = train_text_model(docs.where(~held_out))
    train_tokens = F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    sized_docs = with_word_counts(_read(spark, data_dir, "documents"))
    mix = training_mix(materialize(sized_docs.select("doc_id", "source", "size")))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "spans"
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the holdout set."""
    labels = _read(spark, data_dir, "labels").where(~_is_quality_holdout())
    return quality.train_quality_model(_read(spark, data_dir, "documents"), labels)


def training_mix(sized: DataFrame) -> DataFrame:
    """Mix sources to 1.5x the corpus size with weights 3, 1, 2, using each word at most twice."""
    return mix_sources(sized, round_robin_weights(3, 1, 2), scale=1.5, max_repeats=2)


def training_sequences(docs: DataFrame, *, keep_ids: bool) -> DataFrame:
    """Tokenize and pack documents, returning each piece's position and token id checksum."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    pieces = _with_checksum(
        tokenize_and_split(docs, tokenizer, end_id=0, capacity=SEQUENCE_TOKENS)
    )
    projected = pieces if keep_ids else pieces.drop("ids")
    return pack_pieces(projected, capacity=SEQUENCE_TOKENS, documents=docs.count())


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def _tokenizer(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids"))


def _is_in_fold(folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold).alias("held_out")


def _is_quality_holdout() -> Column:
    return _is_in_fold(folds=4, fold=2)
