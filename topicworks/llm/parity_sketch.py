"""Shingle sets and their parity sketches.

A sketch is an array of 64-bit segments in which each shingle flips one bit. Shingles shared by two
sets cancel out, so the Hamming distance between their sketches, and therefore the number of
differing segments, is at most the size of the sets' symmetric difference.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from topicworks.llm.arrays import (
    reduce_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from topicworks.llm.texts import Texts, hash_ngrams


@dataclass(frozen=True)
class SimilarityConfig:
    """Word shingle length and minimum Jaccard similarity for two texts to match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and a similarity of 1 to 100 percent"
            )

    def allows(self, diff_sizes: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        """Return whether two sets match, given their symmetric difference size and summed sizes."""
        return diff_sizes * (100 + self.percent) <= total_sizes * (100 - self.percent)

    def most_differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and any match."""
        return sizes * (100 - self.percent) // self.percent


@dataclass(frozen=True)
class BandVisits:
    """The size bands each set probes for candidates. A pair is compared in the smaller set's band.

    Band `b` covers the sizes with bit length `b`. Each field has one entry per (set, band) pair.
    """

    sets: np.ndarray
    bands: np.ndarray
    # The band's sketch length, and the maximum number of segments in which a match may differ.
    segments: np.ndarray
    tolerances: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, similarity: SimilarityConfig) -> "BandVisits":
        """Assign each set to the bands it must probe. Empty sets get no band."""
        max_bands = np.frexp(sizes)[1].astype(np.int64)
        min_bands = np.frexp(-(-sizes * similarity.percent // 100))[1]
        band_counts = np.where(sizes > 0, max_bands - min_bands + 1, 0)
        set_indices = np.repeat(np.arange(len(sizes)), band_counts)
        bands = concat_ranges(min_bands, band_counts)
        max_sizes = (1 << bands) - 1
        # Extra segments beyond the pigeonhole minimum let a set skip its most frequent ones.
        segment_counts = similarity.most_differences(max_sizes) * 5 // 4 + 4
        tolerances = similarity.most_differences(
            np.minimum(sizes[set_indices], max_sizes)
        )
        return cls(set_indices, bands, segment_counts, tolerances)

    def where(self, wanted: np.ndarray) -> "BandVisits":
        return BandVisits(
            self.sets[wanted],
            self.bands[wanted],
            self.segments[wanted],
            self.tolerances[wanted],
        )


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit hashes of each text's distinct shingles."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        words = Texts.of(texts, lower=True).words()
        hashes, offsets = hash_ngrams(words.hashes(), words.offsets, shingle_words)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[offsets < len(hashes)]] = True
        unique_indices = np.flatnonzero(is_first)
        return cls(hashes[unique_indices], np.searchsorted(unique_indices, offsets))

    @classmethod
    def of_bytes(cls, sets: Sequence[bytes]) -> "ShingleSets":
        sizes = np.array([len(hashes) // 8 for hashes in sets])
        return cls(np.frombuffer(b"".join(sets), np.uint64), lengths_to_offsets(sizes))

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "ShingleSets":
        sizes = self.sizes[indices]
        return ShingleSets(
            self.hashes[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Identical sets have the same digest."""
        return [
            blake2b(self[i], digest_size=16).digest()
            for i in range(len(self.offsets) - 1)
        ]

    def sketches(self, num_segments: int) -> np.ndarray:
        """Return one row of parity segments per set."""
        bounds = self._segment_bounds(np.full(len(self.sizes), num_segments))
        return reduce_slices(self._bits(), bounds, np.bitwise_xor).reshape(
            -1, num_segments
        )

    def segment_keys(self, visits: BandVisits) -> np.ndarray:
        """Build a join key from the band, index and bits of each segment of each visit's sketch.

        Segments have few bits set, so they would often collide. Each key therefore also includes
        the XOR of the segment's full shingle hashes, which cancels out just as the parity bits do.
        """
        sets = self.take(visits.sets)
        bounds = sets._segment_bounds(visits.segments)
        parities = reduce_slices(sets._bits(), bounds, np.bitwise_xor)
        checksums = reduce_slices(sets.hashes, bounds, np.bitwise_xor)
        segment_ids = concat_ranges(visits.bands << 48, visits.segments).view(np.uint64)
        return (mix64(checksums ^ mix64(segment_ids)) ^ parities).view(np.int64)

    def _bits(self) -> np.ndarray:
        return np.uint64(1) << (self.hashes & 63)

    def _segment_bounds(self, segment_counts: np.ndarray) -> np.ndarray:
        """Return the segment offsets into `hashes`.

        A hash's high bits determine its segment, so each segment is a contiguous slice.
        """
        sizes = self.sizes
        sketch_offsets = lengths_to_offsets(segment_counts)
        segment_indices = (self.hashes >> 32).view(np.int64) * np.repeat(
            segment_counts, sizes
        ) >> 32
        return lengths_to_offsets(
            np.bincount(
                np.repeat(sketch_offsets[:-1], sizes) + segment_indices,
                minlength=sketch_offsets[-1],
            )
        )


class ComparisonBlock:
    """Sets compared within one task: filtered by Hamming distance, then verified exactly."""

    def __init__(self, sets: ShingleSets, similarity: SimilarityConfig):
        self._sets = sets
        self._sizes = sets.sizes
        self._similarity = similarity
        self._sketches = sets.sketches(
            similarity.most_differences(self._sizes.max()) // 4 + 1
        )

    def links(self) -> Iterator[tuple[int, int, float]]:
        """Yield the lower index, higher index and Jaccard similarity of each matching pair."""
        for index in range(1, len(self._sizes)):
            for candidate in self._near(index, np.arange(index)):
                if jaccard := self._verified(index, candidate):
                    yield candidate, index, jaccard

    def merge(self, labels: np.ndarray) -> np.ndarray:
        """Assign each set the minimum label in its connected component.

        Sets are connected if they match or share a label. Already connected sets are not compared.
        """
        labels = labels.copy()
        for index in range(1, len(labels)):
            candidates = self._near(
                index, np.flatnonzero(labels[:index] != labels[index])
            )
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self._verified(index, candidate):
                    min_label, max_label = sorted(labels[[index, candidate]])
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]
        return labels

    def _near(self, index: int, candidates: np.ndarray) -> np.ndarray:
        differing_bits = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[index]
        )
        total_sizes = self._sizes[candidates] + self._sizes[index]
        return candidates[
            self._similarity.allows(
                differing_bits.sum(axis=1, dtype=np.int64), total_sizes
            )
        ]

    def _verified(self, index: int, candidate: int) -> float:
        """Return the Jaccard similarity of two sets, or 0 if it is below the threshold."""
        diff_size = len(
            np.setxor1d(self._sets[index], self._sets[candidate], assume_unique=True)
        )
        total_size = self._sizes[index] + self._sizes[candidate]
        if not self._similarity.allows(diff_size, total_size):
            return 0.0
        return (total_size - diff_size) / (total_size + diff_size)
