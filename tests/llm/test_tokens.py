"""Test encoding, grammar compression and the token store with exact round trips."""

from itertools import accumulate
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    get_tokenizer_path,
)
from tests.support import collect_sorted_rows
from topicworks.llm import tokenizing
from topicworks.llm.grammar import Grammar
from topicworks.llm.token_store import read_documents, read_range, write_token_store
from topicworks.llm.tokenizing import ID_TYPE, TextEncoder
from topicworks.settings import configured

# Concatenating these fragments creates boundaries where text could be split incorrectly.
FRAGMENTS = [
    *"aZéßµªİΣ森😀7.,'!- \n\t\r\x00\x1c\x85\xa0́ 　",
    *'É×÷#$?"(=@`{~_|>',
    *["  ", "\n\n", "the", " The", "'s", "'LL", "क", "<|endoftext|>"],
]


def reference_token_ids(tokenizer, text, end_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def sort_by_checksum(texts):
    return sorted(texts, key=lambda text: crc32(text.encode()))


def assert_matches_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    encoded_docs = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert encoded_docs == [reference_token_ids(tokenizer, text, 1) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_IDS", 20_000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = Random(1)
    encoder = TextEncoder(tokenizer.to_str(), end_id=1)
    assert encoder.goes_by_words
    for _ in range(8):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)
        ]
        assert_matches_tokenizer(
            encoder, tokenizer, [*EDGE_CASE_TEXTS, prose(rng, 300), *texts]
        )


def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = TextEncoder(tokenizer.to_str(), end_id=1)
    assert not encoder.goes_by_words
    assert_matches_tokenizer(encoder, tokenizer, EDGE_CASE_TEXTS)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=6), max_size=8),
    st.integers(1, 30),
    st.data(),
)
def test_grammar_round_trips_any_token_range(phrases, repeats, data):
    ids = np.array(
        [token_id for phrase in phrases for token_id in phrase * repeats] + [70_000],
        ID_TYPE,
    )
    grammar = Grammar.from_bytes(**Grammar.compress(ids).to_bytes())
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("alphabet", [1, 500, 65_000])
def test_grammar_compresses_repeats_even_when_symbols_exceed_16_bits(alphabet):
    ids = np.resize(np.random.default_rng(1).permutation(alphabet), 520_000).astype(
        ID_TYPE
    )
    grammar = Grammar.from_bytes(**Grammar.compress(ids).to_bytes())
    assert len(grammar.sequence) < len(ids) / 100
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


def test_token_store_orders_documents_and_supports_range_reads(spark, output):
    rng = Random(2)
    path = get_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    passage = prose(rng, 400) + " "
    versions = sort_by_checksum(["again", "again", "but other"])
    docs = [
        (None, "no id"),
        *[(-5, text) for text in versions],
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs += [(doc_id, prose(rng, 50)) for doc_id in range(20, 60)]
    encoded_docs = [reference_token_ids(tokenizer, text, 1) for _, text in docs]
    # Make one document longer than a shard.
    docs[30], encoded_docs[30] = (docs[30][0], passage * 1000), reference_token_ids(
        tokenizer, passage, 1
    )[:-1] * 1000
    encoded_docs[30].append(1)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_store(
            create_documents_df(spark, rng.sample(docs, len(docs))),
            output,
            path,
            end_id=1,
        )
    assert len(list(Path(output, "shards").glob("*.parquet"))) > 1

    starts = accumulate(map(len, encoded_docs), initial=0)
    assert collect_sorted_rows(
        read_documents(spark, output), "start", "doc_id", "n_tokens", "ids"
    ) == [
        (start, doc_id, len(token_ids), np.array(token_ids, ID_TYPE).tobytes())
        for start, (doc_id, _), token_ids in zip(starts, docs, encoded_docs)
    ]
    all_token_ids = np.concatenate(encoded_docs).astype(ID_TYPE)
    for start, stop in [
        (5_003, 5_017),
        (3, len(all_token_ids) + 9),
        (10**9, 10**9 + 1),
    ]:
        chunks = collect_sorted_rows(read_range(spark, output, start, stop))
        assert (
            b"".join(chunk for _, chunk in chunks)
            == all_token_ids[start:stop].tobytes()
        )


def test_documents_with_same_id_span_partitions_in_order(spark, output):
    rng = Random(3)
    path = get_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [prose(rng, 9) for _ in range(90)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_store(
            create_documents_df(spark, [(7, text) for text in texts]),
            output,
            path,
            end_id=1,
        )
    assert spark.read.parquet(f"{output}/parts").count() == 3
    assert [
        ids
        for _, ids in collect_sorted_rows(read_documents(spark, output), "start", "ids")
    ] == [
        np.array(reference_token_ids(tokenizer, text, 1), ID_TYPE).tobytes()
        for text in sort_by_checksum(texts)
    ]


def test_empty_input_produces_empty_token_store(spark, output):
    write_token_store(
        create_documents_df(spark, []),
        output,
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    assert collect_sorted_rows(read_documents(spark, output)) == []
