"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are iteratively replaced with new symbols. Each pass counts all
pairs and replaces many at once. When two pairs overlap, the more frequent one takes precedence.
"""

from dataclasses import dataclass

import numpy as np

from topicworks.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges
from topicworks.llm.tokenizing import ID_TYPE

# Break-even point: this many replacements save as many bytes as it takes to store a rule.
MIN_PAIR_FREQUENCY = 4
# Stop after the first pass that shortens the sequence by no more than this fraction.
MIN_GAIN = 0.01

_SLOT_BITS = 19
_PAIRS_PER_PASS = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    Symbol `s` is the token id `terminals[s]` if `s < len(terminals)`, and otherwise the pair
    `rules[s - len(terminals)]`.
    """

    terminals: np.ndarray
    rules: np.ndarray
    # Number of token ids each rule expands to.
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> "Grammar":
        """Compress a sequence of token ids into a grammar."""
        terminals, sequence = _factorize_sorted(token_ids)
        rules = np.empty((0, 2), ID_TYPE)
        lengths = np.ones(len(terminals), np.int64)
        while len(sequence) > MIN_PAIR_FREQUENCY:
            positions, rule_indices, new_rules = _choose_pairs(sequence)
            sequence = sequence.astype(
                _symbol_dtype(len(lengths) + len(new_rules)), copy=False
            )
            sequence[positions] = len(lengths) + rule_indices
            sequence = _delete_indices(sequence, positions + 1)
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
            if len(positions) <= MIN_GAIN * len(sequence):
                break
        return cls(terminals, rules, lengths[len(terminals) :], sequence)

    @classmethod
    def from_bytes(
        cls, terminals: bytes, rules: bytes, rule_lengths: bytes, sequence: bytes
    ) -> "Grammar":
        """Deserialize a grammar written by `to_bytes`."""
        ids = np.frombuffer(terminals, ID_TYPE)
        lengths = np.frombuffer(rule_lengths, ID_TYPE)
        dtype = _symbol_dtype(len(ids) + len(lengths))
        pairs = np.frombuffer(rules, dtype).reshape(-1, 2)
        return cls(ids, pairs, lengths, np.frombuffer(sequence, dtype))

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize the fields as 32-bit little-endian integers; symbols use 16 bits if all fit."""
        dtype = _symbol_dtype(len(self.terminals) + len(self.rules))
        return {
            "terminals": self.terminals.astype(ID_TYPE).tobytes(),
            "rules": self.rules.astype(dtype).tobytes(),
            "rule_lengths": self.rule_lengths.astype(ID_TYPE).tobytes(),
            "sequence": self.sequence.astype(dtype).tobytes(),
        }

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in `[start, stop)`, expanding only the overlapping symbols."""
        lengths = np.concatenate(
            [np.ones(len(self.terminals), np.int64), self.rule_lengths]
        )
        offsets = lengths_to_offsets(lengths.take(self.sequence))
        first = np.searchsorted(offsets, start, side="right") - 1
        symbols, codes = _factorize_sorted(
            self.sequence[first : np.searchsorted(offsets, stop)]
        )
        sizes = lengths[symbols]
        indices = concat_ranges(
            lengths_to_offsets(sizes).take(codes), sizes.take(codes)
        )
        trimmed_indices = indices[start - offsets[first] : stop - offsets[first]]
        return self._unfold(symbols, lengths).take(trimmed_indices)

    def _unfold(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expand the symbols and return their concatenated token ids."""
        offsets = lengths_to_offsets(lengths[symbols])
        positions = offsets[:-1]
        expanded = np.empty(offsets[-1], np.int64)
        while len(symbols):
            # Nonterminals are written too, then overwritten when their left child is expanded.
            expanded[positions] = symbols
            is_rule = symbols >= len(self.terminals)
            left, right = self.rules[
                symbols[is_rule].astype(np.int64) - len(self.terminals)
            ].T
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions[is_rule], positions[is_rule] + lengths[left]]
            )
        return self.terminals.take(expanded)


def _symbol_dtype(n_symbols: int) -> np.dtype:
    return np.dtype("<u2") if n_symbols <= 1 << 16 else ID_TYPE


def _factorize_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    is_present = np.bincount(values) > 0
    distinct = np.flatnonzero(is_present).astype(ID_TYPE)
    return distinct, (np.cumsum(is_present) - 1).astype(
        _symbol_dtype(len(distinct))
    ).take(values)


def _delete_indices(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    keep_mask = np.ones(len(values), bool)
    keep_mask[indices] = False
    return values.take(np.flatnonzero(keep_mask))


def _choose_pairs(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of the pairs to replace, the rule index for each, and the new rules."""
    size = sequence.itemsize
    pairs = np.ndarray(
        len(sequence) - 1, f"<u{2 * size}", sequence, strides=(size,)
    ).copy()
    frequent = _frequent_pairs(pairs)
    # On a hash collision, the less frequent pair is deferred to a later pass.
    ranks_by_slot = np.zeros(1 << _SLOT_BITS, np.uint16)
    ranks_by_slot[_hash_to_slots(frequent)] = np.arange(1, len(frequent) + 1)
    ranks = ranks_by_slot.take(_hash_to_slots(pairs))

    positions = np.flatnonzero(_non_overlapping_mask(ranks))
    pair_ids = ranks.take(positions).astype(np.int64) - 1
    is_match = frequent.take(pair_ids) == pairs.take(positions)
    meets_threshold = (
        np.bincount(pair_ids, is_match, len(frequent)) >= MIN_PAIR_FREQUENCY
    )
    selected = np.flatnonzero(is_match & meets_threshold.take(pair_ids))
    rules = frequent[meets_threshold].view(sequence.dtype).reshape(-1, 2)
    return (
        positions.take(selected),
        (np.cumsum(meets_threshold) - 1).take(pair_ids.take(selected)),
        rules,
    )


def _frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the top pairs that meet `MIN_PAIR_FREQUENCY`, in ascending order of frequency."""
    sorted_pairs = np.sort(pairs)
    starts = np.flatnonzero(np.append(True, sorted_pairs[1:] != sorted_pairs[:-1]))
    counts = np.diff(starts, append=len(pairs))
    frequent_indices = np.flatnonzero(counts >= MIN_PAIR_FREQUENCY)
    frequent = sorted_pairs[starts[frequent_indices]]
    # Break ties by hash. In sorted order, a repeated passage might shrink by only one pair per pass.
    order = np.argsort(
        counts[frequent_indices] << _SLOT_BITS | _hash_to_slots(frequent)
    )
    return frequent[order[-_PAIRS_PER_PASS:]]


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(GOLDEN_GAMMA >> (64 - bits))
    return (pairs * multiplier >> (bits - _SLOT_BITS)).astype(np.int64)


def _non_overlapping_mask(ranks: np.ndarray) -> np.ndarray:
    """Select pairs that overlap no higher-ranked pair. In runs like `aaaa`, keep every other one."""
    mask = ranks > 0
    repeats = np.flatnonzero(mask[1:] & (ranks[1:] == ranks[:-1])) + 1
    mask[:-1] &= ranks[:-1] >= ranks[1:]
    mask[1:] &= ranks[1:] >= ranks[:-1]
    first_repeats = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    mask[repeats[(repeats - first_repeats) % 2 == 0]] = False
    return mask
