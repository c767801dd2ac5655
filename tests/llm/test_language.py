"""Test cross-parsing against substring search, and held-out accuracy on synthetic languages."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from topicworks.llm.automaton import SuffixAutomaton
from topicworks.llm.language import LanguageModel, train_language_model

SCHEMA = "lang string, text string"


def greedy_match_starts(text, exemplar):
    start = 0
    while start < len(text):
        yield start
        match_ends = [
            end
            for end in range(start + 1, len(text) + 1)
            if text[start:end] in exemplar
        ]
        start = max(match_ends, default=start + 1)


@settings(deadline=None, database=None)
@given(
    st.text("abc", max_size=40),
    st.text("abcd", min_size=1, max_size=40),
    st.integers(1, 50),
)
def test_automaton_finds_longest_matches_across_chunks(exemplar, text, chunk_size):
    starts = SuffixAutomaton(exemplar.encode()).phrase_starts(text.encode(), chunk_size)
    assert np.flatnonzero(starts).tolist() == list(greedy_match_starts(text, exemplar))


def test_parses_periodic_text_exactly_with_misaligned_chunks():
    starts = SuffixAutomaton(b"aaaaaaa").phrase_starts(b"a" * 300_000)
    assert np.flatnonzero(starts).tolist() == list(range(0, 300_000, 7))


def test_phrase_counts_are_independent_of_other_texts_in_batch():
    random = Random(3)
    exemplars = {lang: f" {prose(random, 150, lang)} ".encode() for lang in SYLLABLES}
    texts = [
        prose(random, num_words, lang)
        for lang in SYLLABLES
        for num_words in (1, 30, 120)
    ]
    texts.append(exemplars["east"].decode().strip())
    assert LanguageModel(exemplars).count_phrases(pa.array(texts)).tolist() == [
        [
            len(list(greedy_match_starts(f" {text} ".encode(), exemplar)))
            for exemplar in exemplars.values()
        ]
        for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    random = Random(1)
    doc_counts = {"north": 400, "south": 12, "east": 40}
    training_rows = [
        (lang, prose(random, 40, lang))
        for lang, n in doc_counts.items()
        for _ in range(n)
    ]
    training_rows += [
        (None, "unlabelled"),
        ("mute", None),
        ("mute", "123"),
        *[training_rows[0]] * 200,
    ]
    return train_language_model(
        with_conflicting_columns(create_df(spark, SCHEMA, training_rows)),
        sample_docs=100,
    )


def test_identifies_language_of_held_out_texts_despite_class_imbalance(spark, model):
    random = Random(2)
    texts = [
        (lang, prose(random, num_words, lang))
        for lang in SYLLABLES
        for num_words in range(3, 60)
    ]
    texts += [(lang, text.upper().replace(" ", "!! ")) for lang, text in texts[::9]]
    # This text starts in a language other than its dominant one.
    texts.append(("south", prose(random, 5_000) + prose(random, 300_000, "south")))
    predictions_df = create_df(spark, SCHEMA, texts).select(
        "lang", model.identify(spark).alias("found")
    )
    assert sorted(model.exemplars) == sorted(SYLLABLES)
    for lang, predicted, score in predictions_df.select("lang", "found.*").collect():
        assert predicted == lang and 0.5 < score <= 1


def test_text_without_letters_is_undetermined(spark, model):
    docs = create_documents_df(spark, enumerate([None, "", " \n", "12 + 3 €😀", "森"]))
    predictions = collect_sorted_rows(
        docs.withColumn("found", model.identify(spark)).select("doc_id", "found.*")
    )
    assert [row[1:] for row in predictions[:4]] == [("und", 0.0)] * 4
    assert predictions[4][1] in SYLLABLES
    assert (
        collect_sorted_rows(
            create_documents_df(spark, []).select(model.identify(spark))
        )
        == []
    )


def test_ties_pick_first_language_and_untrained_model_returns_undetermined(spark):
    tied_model = LanguageModel({"a": b" same ", "b": b" same "})
    assert tied_model(pa.array(["same"])).to_pylist() == [{"lang": "a", "score": 0.5}]
    untrained_model = train_language_model(create_df(spark, SCHEMA, []))
    assert untrained_model(pa.array(["words"])).to_pylist() == [
        {"lang": "und", "score": 0.0}
    ]
