"""Test the parity-sketch similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    prose,
    get_shingles,
)
from tests.support import assert_same_rows, collect_sorted_rows
from topicworks.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from topicworks.llm.parity_sketch import BandVisits, ShingleSets, SimilarityConfig


def links(shingle_sets, threshold_percent):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            yield i, j


def reference_components(texts, similarity):
    shingle_sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for pair in links(shingle_sets, similarity.percent):
        min_label, max_label = sorted(labels[doc_id] for doc_id in pair)
        labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicates(random):
    """Generate near-threshold texts: edits, chained edits, and truncations across size bands."""
    texts = []
    for num_words in (6, 20, 66, 140, 270):
        original = prose(random, num_words)
        texts += [
            replace_random_words(
                random, original, random.randrange(num_words // 40 + 2)
            )
            for _ in range(12)
        ]
        texts += [
            " ".join(original.split()[: num_words * percent // 100])
            for percent in range(70, 101, 5)
        ]
    for _ in range(12):
        texts.append(replace_random_words(random, texts[-1], 3))
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 90), SimilarityConfig(5, 80), SimilarityConfig(1, 45)],
)
def test_similar_sets_share_a_band_within_both_tolerances(similarity):
    texts = generate_near_duplicates(Random(similarity.percent))
    shingle_sets = ShingleSets.of_texts(pa.array(texts), similarity.shingle_words)
    visits = BandVisits.of(shingle_sets.sizes, similarity)
    keys = np.split(shingle_sets.segment_keys(visits), np.cumsum(visits.segments)[:-1])
    index_by_set_and_band = {
        pair: i for i, pair in enumerate(zip(visits.sets, visits.bands))
    }
    reference_sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    sketches = shingle_sets.sketches(4)
    for pair in links(reference_sets, similarity.percent):
        band = min(len(reference_sets[doc_id]) for doc_id in pair).bit_length()
        left, right = (index_by_set_and_band[doc_id, band] for doc_id in pair)
        assert (keys[left] != keys[right]).sum() <= visits.tolerances[
            [left, right]
        ].min()
        distance = np.bitwise_count(sketches[pair[0]] ^ sketches[pair[1]]).sum()
        assert distance <= len(reference_sets[pair[0]] ^ reference_sets[pair[1]])


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [(SimilarityConfig(3, 90), 256), (SimilarityConfig(5, 80), 3)],
)
def test_components_match_reference_for_large_and_small_blocks(
    spark, similarity, block_sets
):
    random = Random(block_sets)
    shared_prefix = prose(random, 80)
    long_text = prose(random, 20_000)
    distinct_words = [f"w{i}" for i in range(9 + similarity.shingle_words)]
    threshold_pair = [
        " ".join(distinct_words),
        " ".join(distinct_words[: similarity.percent // 10 - 10]),
    ]
    texts = (
        generate_near_duplicates(random)
        + EDGE_CASE_TEXTS * 2
        + threshold_pair
        + [long_text, replace_random_words(random, long_text, 50)]
    )
    texts += [
        f"{shared_prefix} {prose(random, num_words)}" for num_words in range(0, 60, 3)
    ]
    texts += [texts[0].upper(), texts[30].replace(" ", "\n ")]
    random.shuffle(texts)
    docs = create_documents_df(spark, enumerate(texts))
    components_df = jaccard_components(docs, similarity, block_sets=block_sets)
    assert collect_sorted_rows(components_df) == reference_components(texts, similarity)


def test_links_all_similar_distinct_sets_and_each_exact_duplicate_once(spark):
    texts = [*generate_near_duplicates(Random(3)), *EDGE_CASE_TEXTS] * 2
    shingle_sets = [get_shingles(text, 5) for text in texts]
    expected = [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in links(shingle_sets, 80)
        if shingle_sets.index(shingle_sets[i]) == i
        and shingle_sets.index(shingle_sets[j]) in (i, j)
    ]
    assert (
        collect_sorted_rows(
            jaccard_links(create_documents_df(spark, enumerate(texts)), block_sets=4)
        )
        == expected
    )


def test_keeps_one_document_per_cluster(spark):
    random = Random(1)
    text = prose(random, 200)
    other_text = prose(random, 200)
    expected = [(None, text), (1, text), (4, other_text), (5, ""), (6, ""), (7, None)]
    docs = create_documents_df(
        spark,
        [*expected, (1, text), (2, text), (3, replace_random_words(random, text, 1))],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(collect_sorted_rows(deduped_df, "doc_id", "text"), expected)


def test_empty_input_has_no_components(spark):
    assert collect_sorted_rows(jaccard_components(create_documents_df(spark, []))) == []
