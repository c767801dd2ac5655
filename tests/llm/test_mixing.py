"""Test source mixing, and check apportionment against sequential seat allocation."""

from collections import Counter
from fractions import Fraction
from functools import partial
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from topicworks.llm.apportionment import allocate_capped_shares, sainte_lague
from topicworks.llm.mixing import (
    weights_by_name,
    mix_sources,
    round_robin_weights,
    resample_documents,
    with_word_counts,
)

SCHEMA = "doc_id bigint, source string, size bigint"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=7).filter(any), st.integers(0, 90)
)
def test_sainte_lague_matches_sequential_highest_quotient_allocation(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)), key=lambda i: Fraction(votes[i], 2 * expected[i] + 1)
            )
        ] += 1
    assert sainte_lague(np.array(votes), seats).tolist() == expected


def test_redistributes_excess_until_no_cap_is_exceeded():
    weights = np.array([3.0, 1, 2, 0])
    caps = np.array([10.0, 100, 40, 5])
    assert allocate_capped_shares(90, weights, caps).tolist() == [10, 40, 40, 0]
    assert allocate_capped_shares(999, weights, caps).tolist() == [10, 100, 40, 0]


def test_mix_approximates_source_targets_and_is_deterministic(spark):
    random = Random(1)
    sources = ["hot"] * 5 + ["Z", "a", "é", "", None]
    docs = [
        (doc_id, random.choice(sources), random.randrange(400))
        for doc_id in range(1500)
    ]
    docs += [(None, "a", 7), (2000, "a", None), (2001, "Z", 50_000), docs[0], docs[0]]
    docs_df = with_conflicting_columns(create_df(spark, SCHEMA, docs))
    mix = partial(
        mix_sources,
        weigh=round_robin_weights(3, 1, 2),
        scale=1.5,
        max_repeats=2,
        shard_docs=100,
    )
    columns = ("doc_id", "source", "size", "source_size", "target", "taken")
    result = mix(docs_df).toArrow()

    source_names = ["", "Z", "a", "hot", "é", None]
    sizes = np.array(
        [
            sum(size or 0 for _, source, size in docs if source == name)
            for name in source_names
        ]
    )
    targets = allocate_capped_shares(
        1.5 * sizes.sum(), np.array([3.0, 1, 2] * 2), 2.0 * sizes
    )
    sampled_sizes = Counter()
    for row in result.to_pylist():
        source_index = source_names.index(row["source"])
        assert (row["source_size"], row["target"]) == (
            sizes[source_index],
            targets[source_index],
        )
        sample_counts = np.zeros(row["size"] or 0)
        for span in row["spans"]:
            sample_counts[span["start"] : span["start"] + span["length"]] += 1
        assert sample_counts.sum() == row["taken"] and sample_counts.max(initial=0) <= 2
        sampled_sizes[row["source"]] += row["taken"]
    assert len(result) == len(docs)
    assert [sampled_sizes[name] for name in source_names] == pytest.approx(
        targets, rel=0.003
    )
    assert collect_sorted_rows(
        mix(docs_df.repartition(3)), *columns
    ) == collect_sorted_rows(result, *columns)
    assert collect_sorted_rows(mix(docs_df, seed=1), *columns) != collect_sorted_rows(
        result, *columns
    )


def test_size_equals_word_count(spark):
    texts = [*EDGE_CASE_TEXTS, "no\xa0break\x0btab", prose(Random(1), 300_000)]
    result = with_word_counts(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(result, "doc_id", "size") == [
        (doc_id, len(split_words(text))) for doc_id, text in enumerate(texts)
    ]


def test_resampling_repeats_whole_documents_and_preserves_columns(spark):
    docs = [
        (1, "twice", "a b c"),
        (2, "twice", "d"),
        (3, "never", "e f g h"),
        (4, "twice", None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, source string, text string", docs)
    )
    resampled_df = resample_documents(
        docs_df,
        partial(mix_sources, weigh=weights_by_name({"twice": 1}), max_repeats=2),
    )
    assert resampled_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(resampled_df, "doc_id", "source", "text"), docs[:2] * 2
    )


@pytest.mark.parametrize("docs", [[], [(1, None, 0)]])
def test_samples_nothing_when_input_has_no_words(spark, docs):
    result = mix_sources(create_df(spark, SCHEMA, docs), round_robin_weights(1))
    assert collect_sorted_rows(result, "target", "taken") == [(0.0, 0)] * len(docs)
