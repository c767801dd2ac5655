"""Test best-fit packing against a naive implementation and by reassembling the documents."""

from functools import partial
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from topicworks.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from topicworks.llm.tokenizing import ID_TYPE
from topicworks.sources.scratch import materialize


def best_fit_offsets(lengths, capacity, open_bins):
    loads = []
    for length in lengths:
        offset = max((load for load in loads if load + length <= capacity), default=0)
        if offset:
            loads.remove(offset)
        if offset + length < capacity:
            if len(loads) == open_bins:
                loads.remove(max(loads))
            loads.append(offset + length)
        yield offset


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_bitset_packer_matches_linear_search(open_bins):
    lengths = Random(open_bins).choices(range(1, 41), k=2000)
    packer, loads = BestFitPacker(40, open_bins), {}
    for length, expected in zip(lengths, best_fit_offsets(lengths, 40, open_bins)):
        bin_id, offset = packer.place(length)
        assert offset == expected == loads.get(bin_id, 0)
        loads[bin_id] = offset + length


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        BestFitPacker(8, 2).place(9)


def test_packing_preserves_documents_with_minimal_splits(spark):
    rng = Random(1)
    path = get_tokenizer_path("byte_bpe_50k.json")
    capacity = 32
    texts = [*EDGE_CASE_TEXTS, " a" * 31, " a" * 32, " a" * 63, prose(rng, 20_000)]
    docs = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    docs += [(doc_id, prose(rng, rng.randrange(20))) for doc_id in range(100, 300)]
    pieces_df = tokenize_and_split(
        create_documents_df(spark, docs), path, end_id=0, capacity=capacity
    )
    pack_options = {
        "capacity": capacity,
        "documents": len(docs),
        "open_bins": 8,
        "shard_documents": 80,
    }
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), **pack_options)
    packed_df = materialize(
        packed_df.select(*pieces_df.columns, "sequence_id", "offset")
    )

    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    assert_same_rows(collect_sorted_rows(packed_df, *pieces_df.columns), expected)

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert max(map(len, sequences.values())) == 4 * capacity
    assert sum(map(len, sequences.values())) == sum(
        len(piece[-1]) for piece in expected
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_packing_is_space_efficient_and_independent_of_partitioning(spark):
    lengths = np.random.default_rng(1).lognormal(6.5, 1, 20_000).astype(int) % 2048 + 1
    input_rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths.tolist())]
    pieces_df = create_df(
        spark,
        "doc_id bigint, piece int, length bigint",
        [*input_rows, (None, None, None)],
    )
    pack = partial(pack_pieces, capacity=2048, documents=len(input_rows))
    packed_rows = collect_sorted_rows(pack(pieces_df))
    assert packed_rows == collect_sorted_rows(pack(pieces_df.repartition(3)))
    assert len({row[3] for row in packed_rows}) < 1.005 * lengths.sum() / 2048


def test_empty_input_produces_no_sequences(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    pieces_df = tokenize_and_split(
        create_documents_df(spark, []), path, end_id=0, capacity=8
    )
    assert collect_sorted_rows(pack_pieces(pieces_df, capacity=8, documents=0)) == []
