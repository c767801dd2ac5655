"""Test the quality classifier's holdout accuracy on synthetic high- and low-quality text."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from topicworks.llm.quality import FtrlOptimizer, filter_by_quality, train_quality_model

LABEL_SCHEMA = "doc_id bigint, quality int"


def is_high_quality(doc_id):
    return doc_id % 5 > 0


def generate_corpus(doc_ids):
    rng = Random(doc_ids.start)
    return [
        (
            doc_id,
            (prose if is_high_quality(doc_id) else junk)(rng, rng.randrange(8, 80)),
        )
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = generate_corpus(range(300))
    labels = [(doc_id, int(is_high_quality(doc_id))) for doc_id, _ in docs]
    labels += [(None, 1), (1, None), (300, None), (999, 0), labels[0]]
    docs += [(None, "no id"), (300, None), docs[0]]
    return train_quality_model(
        create_documents_df(spark, docs),
        with_conflicting_columns(create_df(spark, LABEL_SCHEMA, labels)),
    )


def test_filter_keeps_only_high_quality_holdout_documents(spark, model):
    long_docs = [(5001, prose(Random(1), 300_000)), (5005, junk(Random(1), 300_000))]
    docs_df = create_documents_df(spark, generate_corpus(range(1000, 1400)) + long_docs)
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        row for row in collect_sorted_rows(docs_df, "doc_id") if is_high_quality(*row)
    ]


def test_score_depends_only_on_document_text(spark, model):
    docs_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS * 2))
    scores = [
        score
        for _, score in collect_sorted_rows(
            docs_df.select("doc_id", model.score(spark))
        )
    ]
    assert scores == [
        model(pa.array([text], pa.string()))[0].as_py() for text in EDGE_CASE_TEXTS * 2
    ]
    assert all(0 <= score <= 1 for score in scores) and len(set(scores[:3])) == 1
    assert (
        collect_sorted_rows(filter_by_quality(create_documents_df(spark, []), model))
        == []
    )


def test_model_trained_without_labels_keeps_all_documents(spark):
    docs_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    untrained_model = train_quality_model(docs_df, create_df(spark, LABEL_SCHEMA, []))
    assert untrained_model(pa.array(["any text"])).to_pylist() == [0.5]
    assert filter_by_quality(docs_df, untrained_model).count() == len(EDGE_CASE_TEXTS)


def test_single_ftrl_update_leaves_weak_feature_weight_at_zero():
    optimizer = FtrlOptimizer(3, rate=0.5, l1=0.1, l2=1.0)
    optimizer.learn(np.array([0, 2]), np.array([1.0, 0.1]), label=1)
    # The gradients are -0.5 and -0.05, and the first weight is (0.5 - 0.1) / ((1 + 0.5) / 0.5 + 1).
    assert optimizer.weights().tolist() == pytest.approx([0.1, 0, 0])
