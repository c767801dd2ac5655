"""Packing documents into training sequences with bounded-space online best-fit bin packing.

The packer (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First",
2001) keeps a fixed number of sequences open. Each piece is assigned on arrival to the sequence with
the tightest fit and is never moved. If it fits none, the fullest sequence is closed and a new one
is opened. Pieces are hash-partitioned into shards, and each shard streams through its own packer.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicworks.llm.arrays import (
    lengths_to_offsets,
    offsets_to_slice_ids,
    concat_ranges,
    to_binary_array,
)
from topicworks.llm.frames import ROW_STRUCT_COLUMN, pack_columns, unpack_columns
from topicworks.llm.tasks import Batches, map_batches, map_texts
from topicworks.llm.tokenizing import ENCODE_BYTES, TextEncoder

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class BestFitPacker:
    """Best-fit bin packer that keeps at most `open_bins` bins open.

    Free space is tracked in a bitset: bit `n` is set if an open bin has exactly `n` free slots.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._vacancies = open_bins
        self._free_spaces = 0
        self._bins_by_space = defaultdict(list)
        self._bins_made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 <= length <= self._capacity:
            raise ValueError(
                f"A piece of {length} does not fit a sequence of {self._capacity}"
            )
        if fit_mask := self._free_spaces >> length << length:
            bin_id, free_space = self._take_fullest(fit_mask)
        else:
            bin_id = self._bins_made
            free_space = self._capacity
            self._bins_made += 1
        if free_space > length:
            if not self._vacancies:
                self._take_fullest(self._free_spaces)
            self._vacancies -= 1
            self._bins_by_space[free_space - length].append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
        return bin_id, self._capacity - free_space

    def _take_fullest(self, space_mask: int) -> tuple[int, int]:
        free_space = (space_mask & -space_mask).bit_length() - 1
        bin_id = self._bins_by_space[free_space].pop()
        if not self._bins_by_space[free_space]:
            self._free_spaces ^= 1 << free_space
        self._vacancies += 1
        return bin_id, free_space


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the token ids only if they exceed `capacity`.

    The first piece holds the remainder, so all later pieces are full. Returns `PIECE_SCHEMA` rows:
    `start` is the piece's token offset in the document, and `ids` are little-endian 32-bit
    integers. A null or empty text yields one piece containing only `end_id`. Every row is
    processed, even if its `doc_id` is null or duplicated; other columns are ignored.
    """
    encoder = TextEncoder.shared(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        token_ids, offsets = encoder.value.encode(batch["text"])
        full_pieces, remainder = np.divmod(np.diff(offsets) - 1, capacity)
        doc_indices = offsets_to_slice_ids(lengths_to_offsets(full_pieces + 1))
        piece_indices = concat_ranges(0, full_pieces + 1)
        lengths = np.where(piece_indices == 0, remainder[doc_indices] + 1, capacity)
        piece_offsets = lengths_to_offsets(lengths)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_offsets[:-1] - offsets[doc_indices],
            "length": lengths,
            "ids": to_binary_array(token_ids, piece_offsets),
        }

    texts_df = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return map_texts(texts_df, tokenize_batch, PIECE_SCHEMA, ENCODE_BYTES)


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int,
    documents: int,
    open_bins: int = 2048,
    shard_documents: int = 1 << 14,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    `documents` is the approximate document count, used to size the shards without tokenizing the
    texts twice. Each shard processes its pieces in buckets small enough for the open sequences,
    longest first within a bucket so that short pieces can fill the gaps. The result does not
    depend on the input partitioning. Duplicate rows are packed separately, a null length counts as
    0, and empty input gives empty output. Existing `sequence_id` and `offset` columns are
    overwritten.
    """
    piece_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "piece", "length"), 1)
    rows_df = pack_columns(
        pieces, F.zeroifnull("length").alias("length"), piece_hash.alias("draw")
    )
    num_shards = max(1, math.ceil(documents / shard_documents))
    num_buckets = max(1, math.ceil(documents / num_shards / (2 * open_bins)))

    def pack_partition(batches: Batches) -> Batches:
        packer = BestFitPacker(capacity, open_bins)
        for batch in batches:
            placements = [
                packer.place(length) for length in batch["length"].to_pylist()
            ]
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            sequence_ids = bin_ids * num_shards + batch["shard"].to_numpy()
            yield pa.record_batch(
                {
                    ROW_STRUCT_COLUMN: batch[ROW_STRUCT_COLUMN],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    sharded_df = (
        rows_df.withColumn("shard", (F.col("draw") % num_shards).cast("int"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(
            F.shiftright("draw", 32) % num_buckets, F.desc("length"), "draw"
        )
    )
    schema = (
        StructType([rows_df.schema[ROW_STRUCT_COLUMN]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = map_batches(sharded_df, pack_partition, schema)
    return unpack_columns(
        packed_df, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `lengths`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )
