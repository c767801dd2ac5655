"""A suffix automaton (Blumer et al., 1985) for greedy longest-match parsing."""

import numpy as np

# The first pass splits the text into chunks of this size and is vectorized across them.
CHUNK_BYTES = 500


class SuffixAutomaton:
    """A state-by-symbol transition table accepting exactly the substrings of a reference text."""

    def __init__(self, reference: bytes):
        alphabet = sorted(set(reference))
        # All bytes missing from the reference map to the last symbol.
        self._symbols = np.full(256, len(alphabet), np.int32)
        self._symbols[alphabet] = np.arange(len(alphabet))
        n_symbols = len(alphabet) + 1
        transitions = _build_transitions(
            self._symbols.take(np.frombuffer(reference, np.uint8)).tolist(), n_symbols
        )
        # Each entry is twice the next state's row offset, plus 1 if the match cannot be extended.
        # In that case the symbol starts a new phrase, so the root's transition is used.
        is_missing = transitions == 0
        transitions *= 2 * n_symbols
        np.copyto(transitions, transitions[0] + 1, where=is_missing)
        transitions[0] |= 1
        self._table = transitions.ravel()

    def phrase_starts(self, text: bytes, chunk_size: int = CHUNK_BYTES) -> np.ndarray:
        """Greedily parse a text into substrings of the reference and flag the first byte of each.

        A byte missing from the reference forms its own phrase. `chunk_size` only affects speed.
        """
        padded = np.frombuffer(text + bytes(-len(text) % chunk_size), np.uint8)
        symbols = self._symbols.take(padded)
        entries = self._from_the_root(symbols.reshape(-1, chunk_size)).ravel()
        self._join_stretches(symbols, entries, chunk_size)
        return entries[: len(text)] & 1

    def _from_the_root(self, chunks: np.ndarray) -> np.ndarray:
        """Parse each chunk independently from the root and return each symbol's table entry."""
        entries = np.empty_like(chunks)
        row_offsets = np.zeros(len(chunks), np.int32)
        for step, symbols in enumerate(chunks.T):
            entries[:, step] = row_offsets = self._table.take(row_offsets + symbols)
            row_offsets >>= 1
        return entries

    def _join_stretches(
        self, symbols: np.ndarray, entries: np.ndarray, chunk_size: int
    ) -> None:
        """Reparse in place across each chunk boundary until the result matches the chunk's parse.

        This usually converges within a phrase or two, and no entry is corrected twice.
        """
        table, symbols, entries = map(memoryview, (self._table, symbols, entries))
        for boundary in range(chunk_size, len(symbols), chunk_size):
            entry = entries[boundary - 1]
            for position in range(boundary, len(symbols)):
                entry = table[(entry >> 1) + symbols[position]]
                if entry == entries[position]:
                    break
                entries[position] = entry


def _build_transitions(symbols: list[int], n_symbols: int) -> np.ndarray:
    """Build the transition table online. 0 means no transition, since none leads to the root."""
    transitions = np.zeros((2 * len(symbols) + 1, n_symbols), np.int32)
    table = memoryview(transitions)
    suffix_links, lengths, last = [-1], [0], 0
    for symbol in symbols:
        state, last = last, len(suffix_links)
        lengths.append(lengths[state] + 1)
        suffix_links.append(0)
        while state >= 0 and not table[state, symbol]:
            table[state, symbol], state = last, suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = table[state, symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(suffix_links)
            lengths.append(lengths[state] + 1)
            suffix_links.append(suffix_links[target])
            transitions[clone] = transitions[target]
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and table[state, symbol] == target:
                table[state, symbol], state = clone, suffix_links[state]
    return transitions[: len(suffix_links)].copy()
