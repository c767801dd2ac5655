"""One-permutation MinHash fingerprints as column expressions.

Each shingle is hashed once. The high bits select a bin, and each bin keeps its minimum hash (Li,
Owen and Zhang, 2012). An empty bin copies the first non-empty bin in its own probe sequence, which
is the same for all texts (Shrivastava, "Optimal Densification", 2017). Only the low bits of each
bin are stored, and similarity estimates correct for random collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicworks.llm.frames import bind_once

# After this many probes, fall back to scanning all bins in hash order to guarantee termination.
DIRECT_PROBES = 24


@dataclass(frozen=True)
class MinHash:
    """A fingerprint format: `bins` minimum shingle hashes of `bits` bits each, packed into longs."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 64
            or self.bins.bit_count() != 1
        ):
            raise ValueError(
                "bits must be a power of two up to 16, and bins one from 64"
            )

    def add_to(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add a fingerprint column, replacing any existing column with the same name."""
        return docs.withColumn(output_col, self.fingerprint(F.col(text_col)))

    def fingerprint(self, text: Column) -> Column:
        """Return an array of longs that depends only on the text's set of lowercased shingles.

        A text with fewer than `shingle_words` words produces one shingle. So do blank and null
        texts, which all share the same fingerprint.
        """
        words = F.array_remove(
            F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""
        )
        minima = bind_once(
            F.sort_array(bind_once(words, self._shingle_hashes)),
            self._least_of_each_bin,
        )
        return bind_once(bind_once(minima, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity, between 0 and 1, from two fingerprints."""
        mismatches = F.zip_with(
            left, right, lambda a, b: self._differing_bins(a.bitwiseXOR(b))
        )
        match_rate = (
            1 - F.aggregate(mismatches, F.lit(0), lambda acc, n: acc + n) / self.bins
        )
        collision_prob = 2.0**-self.bits
        return F.greatest(
            (match_rate - collision_prob) / (1 - collision_prob), F.lit(0.0)
        )

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        )
        return F.transform(
            starts,
            lambda i: F.xxhash64(
                *[F.get(words, i + n) for n in range(self.shingle_words)]
            ),
        )

    def _bin(self, value: Column) -> Column:
        return (F.shiftright(value, 65 - self.bins.bit_length()) + self.bins // 2).cast(
            "int"
        )

    def _bins_skipped(self, sorted_hashes: Column, index: Column) -> Column:
        """Count the empty bins between a hash and its predecessor; -1 if they share a bin."""
        previous_bin = F.coalesce(self._bin(F.get(sorted_hashes, index - 1)), F.lit(-1))
        return self._bin(F.get(sorted_hashes, index)) - previous_bin - 1

    def _least_of_each_bin(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes, lambda _, i: self._bins_skipped(sorted_hashes, i) >= 0
        )

    def _densified(self, minima: Column) -> Column:
        def pad_empty_bins(value: Column, index: Column) -> Column:
            padding = F.array_repeat(
                F.lit(None).cast("bigint"), self._bins_skipped(minima, index)
            )
            return F.array_append(padding, value)

        def fill_bin(bins: Column, bin_id: Column) -> Column:
            probes = [
                self._bin(F.xxhash64(bin_id, F.lit(-n - 1)))
                for n in range(DIRECT_PROBES)
            ]
            ranked = F.transform(
                minima,
                lambda v: F.struct(F.xxhash64(bin_id, self._bin(v)), v.alias("v")),
            )
            source = F.coalesce(
                *[F.get(bins, probe) for probe in probes], F.array_min(ranked)["v"]
            )
            # Rehash so that bins copying the same value do not have correlated collisions.
            return F.coalesce(F.get(bins, bin_id), F.xxhash64(bin_id, source))

        bin_ids = F.sequence(F.lit(0), F.lit(self.bins - 1))
        return bind_once(
            F.flatten(F.transform(minima, pad_empty_bins)),
            lambda bins: F.transform(bin_ids, lambda bin_id: fill_bin(bins, bin_id)),
        )

    def _packed(self, values: Column) -> Column:
        def append_bits(acc: Column, value: Column) -> Column:
            return F.shiftleft(acc, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        bins_per_long = 64 // self.bits
        zero = F.lit(0).cast("bigint")
        starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_long))
        return F.transform(
            starts,
            lambda i: F.aggregate(F.slice(values, i, bins_per_long), zero, append_bits),
        )

    def _differing_bins(self, xor_bits: Column) -> Column:
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = int.from_bytes(lowest_bits.to_bytes(8), signed=True)
        shifted = [F.shiftrightunsigned(xor_bits, shift) for shift in range(self.bits)]
        return F.bit_count(
            reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(mask)
        )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hex string with 16 digits per long."""
    hex_parts = F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(hex_parts, ""))
