"""Test line deduplication and its suffix array against brute-force reference implementations."""

from collections import Counter
from itertools import takewhile
from random import Random

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from topicworks.llm.line_dedup import dedup_lines, drop_repeated_lines
from topicworks.llm.suffix_array import build_suffix_array


def reference_dedup_lines(texts, min_lines, min_bytes):
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        removed_indices = set()
        for start in range(len(nonblank_indices)):
            for end in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(lines[i] for i in nonblank_indices[start:end])
                meets_threshold = (
                    len(run) >= min_lines or len("".join(run).encode()) >= min_bytes
                )
                if meets_threshold and run in seen:
                    removed_indices.update(nonblank_indices[start:end])
                seen.add(run)
        for left, right in zip(nonblank_indices, nonblank_indices[1:]):
            if {left, right} <= removed_indices:
                removed_indices.update(range(left, right))
        yield text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )


def test_ranks_match_sorted_suffixes_for_large_and_small_intervals(spark):
    random = Random(1)
    sequences = [random.choices(range(3), k=random.randrange(12)) for _ in range(25)]
    sequences += [[0] * 9, [1, 2, 77, 1, 2], sequences[3]]
    symbol_counts = Counter(symbol for sequence in sequences for symbol in sequence)
    suffixes = {
        (doc_id, start): tuple(
            takewhile(lambda symbol: symbol_counts[symbol] > 1, sequence[start:])
        )
        for doc_id, sequence in enumerate(sequences)
        for start in range(len(sequence))
    }
    sorted_suffixes = sorted(filter(None, suffixes.values()))
    schema = (
        "doc_id int, version int, position int, symbol_hash bigint, symbol_check int"
    )
    symbols = [
        (doc_id, 0, start, sequences[doc_id][start], 0) for doc_id, start in suffixes
    ]
    result = build_suffix_array(create_df(spark, schema, symbols), window_rows=12)
    assert collect_sorted_rows(result, "doc_id", "position", "rank", "length") == [
        (*key, sorted_suffixes.index(suffix), len(suffix))
        for key, suffix in suffixes.items()
        if suffix
    ]


@pytest.mark.parametrize(("min_lines", "min_bytes"), [(2, 40), (3, 9)])
def test_removes_only_later_occurrences_of_duplicate_runs(spark, min_lines, min_bytes):
    random = Random(min_lines)
    lines = [
        "",
        " ",
        "a",
        "b",
        " b",
        "é" * 2,
        "four",
        "five!",
        prose(random, 60),
        prose(random, 9),
    ]
    texts = ["\n".join(random.choices(lines, k=random.randrange(9))) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, texts[5], "z\n" * 6, prose(random, 30_000)]
    docs = create_documents_df(spark, enumerate(texts))
    result = dedup_lines(docs, min_lines=min_lines, min_bytes=min_bytes)
    expected = reference_dedup_lines(texts, min_lines, min_bytes)
    assert collect_sorted_rows(result, "doc_id", "text", *CONFLICTING_COLUMNS) == [
        (doc_id, text, *["unrelated"] * len(CONFLICTING_COLUMNS))
        for doc_id, text in enumerate(expected)
    ]


def test_reports_source_of_removed_runs_with_null_and_duplicate_ids(spark, capsys):
    docs = [
        (None, "p\nq"),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "own\na\n\nb\nc\nmore\np\nq"),
    ]
    result = dedup_lines(create_documents_df(spark, docs))
    expected_runs = [
        {"first_line": 1, "last_line": 4, "lines": 3, "source_doc_id": 1},
        {"first_line": 6, "last_line": 7, "lines": 2, "source_doc_id": None},
    ]
    assert_same_rows(
        collect_sorted_rows(result, "doc_id", "text", "removed_lines", "removed_runs"),
        [(*doc, 0, []) for doc in docs[:3]] + [(2, "own\nmore", 5, expected_runs)],
    )
    result.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "InArrow" not in plan


def test_drops_fully_duplicated_documents_and_recomputes_n_chars(spark):
    docs = [
        (1, "a\nb", 3),
        (2, "a\nb\n", 4),
        (3, "a\nb\nrést", 8),
        (4, "", 0),
        (5, None, None),
    ]
    deduped_df = drop_repeated_lines(
        create_df(spark, "doc_id bigint, text string, n_chars bigint", docs)
    )
    assert collect_sorted_rows(deduped_df) == [docs[0], (3, "rést", 4), *docs[3:]]


@pytest.mark.parametrize("docs", [[], [(1, "nothing\nrecurs")]])
def test_input_without_duplicates_is_unchanged(spark, docs):
    assert (
        collect_sorted_rows(
            dedup_lines(create_documents_df(spark, docs)), "doc_id", "text"
        )
        == docs
    )
