"""Test pruned top-k inner product search against a brute-force implementation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from topicworks.llm.top_k import quantize, top_inner_products


def search_top_k(spark, embeddings, k, **options):
    embeddings_df = with_conflicting_columns(
        create_df(spark, "vec_id bigint, embedding array<double>", embeddings)
    )
    vectors_df = embeddings_df.withColumn("vector", quantize(F.col("embedding"), 256))
    return collect_sorted_rows(
        top_inner_products(vectors_df.where("vec_id % 7 = 0"), vectors_df, k, **options)
    )


def brute_force_top_k(embeddings, k):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    for query_id, query in sorted(dict(vectors).items()):
        if query_id % 7 == 0:
            candidates = [
                (vec_id, vector) for vec_id, vector in vectors if vec_id != query_id
            ]
            negated_scores = [
                (-sum(a * b for a, b in zip(query, v)), vec_id)
                for vec_id, v in candidates
            ]
            for rank, (negated_score, vec_id) in enumerate(
                sorted(negated_scores)[:k], 1
            ):
                yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("block_values", [1 << 19, 1500])
def test_pruned_search_matches_brute_force_and_breaks_ties_by_id(spark, block_values):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1200, 12)) * np.geomspace(1, 0.05, 12)
    vectors *= rng.lognormal(size=(1200, 1))
    vectors[::3] = vectors[0]
    vectors[7], vectors[14] = 0, -1e6
    embeddings = list(enumerate(vectors.tolist()))
    actual = search_top_k(spark, embeddings, 5, block_values=block_values)
    assert actual == list(brute_force_top_k(embeddings, 5))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, -0.5]), (1, [-1.0])] * 2 + [(2, []), (7, [1e7, 3.0])]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0], [1e30]]
    embeddings = [
        *valid_rows,
        (None, [9.0]),
        *[(14, vector) for vector in invalid_vectors],
    ]
    assert search_top_k(spark, embeddings, 9) == list(brute_force_top_k(valid_rows, 9))


@pytest.mark.parametrize("embeddings", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, embeddings):
    assert search_top_k(spark, embeddings, 5, block_values=1) == []
