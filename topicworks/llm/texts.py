"""Vectorised extraction and hashing of words and n-grams for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from topicworks.llm.arrays import (
    GOLDEN_GAMMA,
    reduce_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Space-separated UTF-8 texts in a single buffer, padded with eight spaces at each end."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, *, lower: bool = False) -> "Texts":
        """Build from an Arrow array, treating nulls as empty. `lower` lowercases ASCII only."""
        texts = [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
        joined = b" ".join([b" " * 7, *texts, b" " * 7])
        offsets = 8 + lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        return cls(data, offsets[:-1], offsets[1:] - 1)

    def words(self) -> "Spans":
        """Return the spans matching `WORD_PATTERN`."""
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        return self.spans(boundaries[0::2], boundaries[1::2])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> "Spans":
        """Group byte ranges by their containing text. Ranges must be in ascending order."""
        offsets = np.append(np.searchsorted(starts, self.starts), len(starts))
        return Spans(self.data, starts, ends - starts, offsets)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a buffer. Spans `offsets[i]:offsets[i + 1]` belong to text `i`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents, in 8-byte blocks."""
        hashes = self._eight_bytes(self.starts, self.lengths)
        hashes += self.lengths.view(np.uint64) * GOLDEN_GAMMA
        long_spans = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_spans] - 1) // 8
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        span_ids = np.repeat(long_spans, tail_counts)
        tail_blocks = self._eight_bytes(
            self.starts[span_ids] + byte_offsets, self.lengths[span_ids] - byte_offsets
        )
        hashes[long_spans] += reduce_slices(
            mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(tail_counts),
        )
        return mix64(hashes)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and offsets. A non-empty text under `width` words yields one n-gram."""
    word_counts = np.diff(offsets)
    starts = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hashes
    rolling_hashes = padded[: starts[-1]].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : starts[-1] + shift]
    counts = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    return mix64(
        rolling_hashes[concat_ranges(starts[:-1], counts)]
    ), lengths_to_offsets(counts)
