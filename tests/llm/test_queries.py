"""Test queries on the sample tables against their SQL definitions or holdout data."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import get_tokenizer_path
from tests.support import assert_same_rows, run_sql_definition, collect_sorted_rows
from topicworks.llm import queries


def holdout_accuracy(predictions_df, labels_df, match_expr):
    joined_df = predictions_df.where("held_out").join(labels_df, "doc_id")
    return joined_df.agg(F.avg(F.expr(match_expr).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "query",
    [
        queries.similar_documents,
        queries.deduplicated_lines,
        queries.nearest_vectors,
        queries.text_likelihoods,
        queries.source_mix,
    ],
)
def test_query_matches_sql_definition(spark, sample_data, query):
    expected = run_sql_definition(query, sample_data)
    assert len(expected) > 0
    assert_same_rows(
        collect_sorted_rows(query(spark, sample_data), *expected.column_names),
        collect_sorted_rows(expected),
    )


def test_stored_tokens_match_reference_tokenizer(spark, sample_data):
    docs = collect_sorted_rows(
        pq.read_table(f"{sample_data}/documents.parquet"), "doc_id", "text"
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    encoded_docs = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for _, text in docs
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    assert collect_sorted_rows(queries.stored_tokens(spark, sample_data)) == [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), start, token_ids in zip(docs, starts, encoded_docs)
    ]


def test_packed_sequences_are_nearly_full(spark, sample_data):
    texts = pq.read_table(f"{sample_data}/documents.parquet")["text"].to_pylist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    packed_df = queries.packed_sequences(spark, sample_data)
    num_tokens, num_sequences = packed_df.agg(
        F.sum("length"), F.count_distinct("sequence_id")
    ).first()
    assert num_tokens == sum(len(tokenizer.encode(text)) + 1 for text in texts)
    assert 0.99 < num_tokens / num_sequences / queries.SEQUENCE_TOKENS <= 1


def test_quality_classifier_holdout_accuracy(spark, sample_data):
    labels_df = spark.read.parquet(f"{sample_data}/labels.parquet")
    scores_df = queries.quality_scores(spark, sample_data)
    assert holdout_accuracy(scores_df, labels_df, "predicted = quality") > 0.97


def test_language_classifier_holdout_accuracy(spark, sample_data):
    docs_df = spark.read.parquet(f"{sample_data}/documents.parquet")
    predictions_df = queries.document_languages(spark, sample_data)
    assert holdout_accuracy(predictions_df, docs_df, "lang_pred = lang") > 0.98
