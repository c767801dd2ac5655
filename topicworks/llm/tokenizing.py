"""Tokenization from a `tokenizers` file, with a cache so each distinct word is encoded once.

A few frequent words make up most of a corpus. Texts are split at word boundaries, where the
tokenizer would split them anyway, and each worker calls the library only on a cache miss.
"""

import re
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from topicworks.llm.arrays import (
    factorize,
    search_sorted,
    lengths_to_offsets,
    concat_ranges,
)
from topicworks.llm.texts import Spans, Texts

# Token ids are stored and exchanged as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Bytes of text to encode per batch.
ENCODE_BYTES = 2 << 20
# A worker clears its word cache once it holds more than this many token ids.
CACHE_IDS = 1 << 23

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
# ASCII punctuation that ends a word. Excludes characters used inside words or special tokens.
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "'-_<|>[/]")
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
# Synthetic text used to check whether a tokenizer encodes each word independently.
_PROBE_TEXT = (
    f"It's  one.\n\nOf the\nnext 12 345.5 cafés, ,\n  x\t camelCase a{'B'.join(_PUNCTUATION)} "
    f"{_LATIN_LETTERS}.com,y \n"
)


class TextEncoder:
    """Caching equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, plus an end id.

    Falls back to encoding whole texts if tokenization depends on context across word boundaries.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._forget()

    @classmethod
    def shared(cls, spark: SparkSession, tokenizer_file: str, end_id: int) -> Broadcast:
        """Broadcast an encoder for one job. Each worker reuses its copy and cache across tasks."""
        return spark.sparkContext.broadcast(
            cls(Path(tokenizer_file).read_text("utf-8"), end_id)
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if len(self._ids) > CACHE_IDS:
            self._forget()
        texts = Texts.of(column)
        words = (
            _pre_tokenize(texts)
            if self.goes_by_words
            else texts.spans(texts.starts, texts.ends)
        )
        codes, hashes = factorize(words.hashes())
        starts, lengths = self._look_up(words, codes, hashes)
        # The end id is at index 0 of the cache; append it to each text as an extra word.
        codes = np.insert(codes, words.offsets[1:], len(hashes))
        starts = np.append(starts, 0)[codes]
        lengths = np.append(lengths, 1)[codes]
        offsets = lengths_to_offsets(lengths)[
            words.offsets + np.arange(len(words.offsets))
        ]
        return self._ids.take(concat_ranges(starts, lengths)), offsets

    @cached_property
    def goes_by_words(self) -> bool:
        """Whether word-by-word encoding matches whole-text encoding on the probe text."""
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added, "end"])
        words = _pre_tokenize(Texts.of(pa.array([probe])))
        ids_per_word = map(
            self._word_ids, _decode_words(words, np.arange(len(words.starts)))
        )
        return list(chain.from_iterable(ids_per_word)) == self._text_ids(probe)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self):
        return self._tokenizer.model

    @cached_property
    def _model_spelling(self) -> list[str]:
        """Translation table from each Latin-1 character to its normalised, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        table = list(map(chr, range(256)))
        if normalizer:
            table = list(map(normalizer.normalize_str, table))
        if pre_tokenizer:
            table = [
                "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(s))
                for s in table
            ]
        return table

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        """Encode a word. Letter-only words skip pre-tokenization, the library's main cost."""
        if not _PLAIN_WORD.fullmatch(word):
            return self._text_ids(word)
        return [
            token.id
            for token in self._model.tokenize(word.translate(self._model_spelling))
        ]

    def _forget(self) -> None:
        self._ids = np.array([self._end_id], ID_TYPE)
        # Cache index: sorted word hashes, each with its `_ids` slice packed as start << 32 | count.
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int64)

    def _look_up(
        self, words: Spans, codes: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's cache offset and token count, caching any new words."""
        order = np.argsort(hashes)
        slots, is_cached = search_sorted(self._hashes, hashes[order])
        entries = np.empty(len(hashes), np.int64)
        entries[order[is_cached]] = self._places[slots[is_cached]]

        misses = order[~is_cached]
        span_indices = np.empty(len(hashes), np.int64)
        span_indices[codes] = np.arange(len(codes))
        encode = self._word_ids if self.goes_by_words else self._text_ids
        ids, offsets = [], [0]
        for word in _decode_words(words, span_indices[misses]):
            ids += encode(word)
            offsets.append(len(ids))
        entries[misses] = (len(self._ids) + np.array(offsets)[:-1]) << 32 | np.diff(
            offsets
        )
        self._ids = np.concatenate([self._ids, np.array(ids, ID_TYPE)])
        self._hashes = np.insert(self._hashes, slots[~is_cached], hashes[misses])
        self._places = np.insert(self._places, slots[~is_cached], entries[misses])
        return entries >> 32, entries & 0xFFFFFFFF


def _pre_tokenize(texts: Texts) -> Spans:
    """Split before a space or newline that ends a word, and before punctuation after a letter.

    A single newline is also split from a following letter, so that word can use the fast path.
    """
    data = texts.data
    current = data[3:]
    prev1 = data[2:-1]
    prev2 = data[1:-2]
    prev3 = data[:-3]
    # In UTF-8, non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    after_word = ((prev1 > 0x20) & (prev1 < 0x7F)) | (prev2 > 0xC2)
    after_word |= (prev3 == 0xE0) | (prev3 > 0xE3)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # All characters with lead byte C3 are letters, except the multiplication and division signs.
    after_letter = is_letter[2:-1] | (
        (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
    )
    is_start = np.zeros(len(data), bool)
    is_start[3:] = after_word & ((current == ord(" ")) | (current == ord("\n")))
    is_start[3:] |= is_start[2:-1] & (prev1 == ord("\n")) & is_letter[3:]
    word_ends = 3 + np.flatnonzero(after_letter & ~is_letter[3:] & ~is_start[3:])
    is_start[word_ends] = _IS_PUNCTUATION[data[word_ends]]
    is_start[texts.ends] = False
    is_start[texts.starts] = True
    starts = np.flatnonzero(is_start[: texts.ends[-1] + 1])
    ends = np.roll(starts, -1)
    ends[np.searchsorted(starts, texts.ends, side="right") - 1] = texts.ends
    return texts.spans(starts, ends)


def _decode_words(words: Spans, indices: np.ndarray) -> list[str]:
    data = words.data.tobytes()
    starts = words.starts[indices]
    bounds = zip(
        starts.tolist(), (starts + words.lengths[indices]).tolist(), strict=True
    )
    return [data[start:end].decode("utf-8", "replace") for start, end in bounds]
