"""Test the pipeline end to end on a synthetic corpus with one targeted case per stage."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    replace_random_words,
    junk,
    prose,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from topicworks.sources.scratch import materialize

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(autouse=True)
def needs_a_tokenizer():
    get_tokenizer_path("byte_bpe_50k.json")


def write_tables(spark, data_dir, texts, labels):
    docs = [
        (doc_id, text, None, "ab"[doc_id % 2], text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    with_conflicting_columns(create_df(spark, SCHEMA, docs)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_removes_only_targeted_content(spark, output):
    rng = Random(1)
    clean_docs = {doc_id: f"{prose(rng, 90)}\n{prose(rng, 90)}" for doc_id in range(60)}
    low_quality_docs = {doc_id: junk(rng, 60) for doc_id in range(60, 100)}
    unique_line = prose(rng, 70)
    duplicate_docs = {
        100: clean_docs[0],
        101: "\n".join(
            replace_random_words(rng, line, 1) for line in clean_docs[1].split("\n")
        ),
        102: f"{unique_line}\n{clean_docs[2].splitlines()[0]}",
    }
    labels = [(doc_id, int(doc_id in clean_docs)) for doc_id in range(100)]
    write_tables(spark, output, clean_docs | low_quality_docs | duplicate_docs, labels)

    stage_dfs = [spark.read.parquet(f"{output}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], output)))
    filtered, line_deduped, doc_deduped, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_dfs[1:5]
    )

    assert dict(filtered) == clean_docs | duplicate_docs
    assert dict(line_deduped) == clean_docs | {
        101: duplicate_docs[101],
        102: unique_line,
    }
    assert dict(doc_deduped) == clean_docs | {102: unique_line}
    # Source "a" has weight 3 and is capped at 2x upsampling; "b" fills the remainder at about 1x.
    copy_counts = Counter(doc_id for doc_id, _ in mixed)
    assert set(mixed) == set(doc_deduped)
    assert all(copy_counts[doc_id] == 2 for doc_id in copy_counts if doc_id % 2 == 0)
    assert sum(copy_counts[doc_id] for doc_id in copy_counts if doc_id % 2) == 30
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(stage_dfs[5], "doc_id"))
        == copy_counts
    )


def test_pipeline_handles_empty_tables(spark, output):
    write_tables(spark, output, {}, [])
    assert collect_sorted_rows(corpus_pipeline.run(spark, output)) == []
