"""Fast use of a word tokenizer: each distinct word of a batch is encoded once."""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from monsoon.llm.blocks import LOWER, distinct, ragged, span_hashes, text_bytes, word_spans

_PUNCTUATION = np.isin(np.arange(256), [ord("."), ord(",")])
_LETTER = np.isin(LOWER, np.arange(97, 123))

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts, for tokenizers that lower-case, drop white space and part letters from punctuation.

    With such a tokenizer a text's ids are those of its words, one after the
    other. Words seen before come from a cache of at most ``limit`` words.
    """

    def __init__(self, path: str, limit: int = 900_000):
        self.tokenizer = Tokenizer.from_file(path)
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xA1, 0x100)}
        self.limit = limit
        self.known: dict[int, bytes] = {}

    def _encode_new(self, words: dict[int, bytes]) -> None:
        rest, tokenize = {}, self.tokenizer.model.tokenize
        for key, word in words.items():
            word = word.decode("utf-8", "replace")
            plain = word.lower()
            if plain.isalpha() and max(plain) <= "\xff":  # Latin letters alone: normal already, and one word
                self.known[key] = array("I", [t.id for t in tokenize(plain.translate(self.letters))]).tobytes()
            else:
                rest[key] = word
        for key, found in zip(rest, self.tokenizer.encode_batch_fast(list(rest.values()), add_special_tokens=False)):
            self.known[key] = array("I", found.ids).tobytes()

    def _words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the distinct words, how many each has, each word's place among them, words before each text."""
        raw, offsets = text_bytes(column)
        data = LOWER[raw]
        starts, ends, first = word_spans(data, offsets)
        # Special tokens such as <|end|> are told apart by case: words with "<" stay as they are.
        for i in np.unique(np.searchsorted(starts, np.flatnonzero(raw == ord("<")), "right") - 1):
            data[starts[i] : ends[i]] = raw[starts[i] : ends[i]]
        # A full stop or comma after a letter is a word of its own.
        cut = np.flatnonzero(ends - starts > 1)
        cut = cut[_PUNCTUATION[data[ends[cut] - 1]] & _LETTER[data[ends[cut] - 2]]]
        marks = ends[cut] - 1
        ends = ends.copy()
        ends[cut] -= 1
        first = first + np.searchsorted(cut, first)
        starts, ends = np.insert(starts, cut + 1, marks), np.insert(ends, cut + 1, marks + 1)

        keys, at, place = distinct(span_hashes(data, starts, ends))
        keys = keys.tolist()
        ids = list(map(self.known.get, keys))
        new = [i for i, found in enumerate(ids) if found is None]
        if new:
            if len(self.known) + len(new) > self.limit:
                self.known.clear()
            text = data.tobytes()
            self._encode_new({keys[i]: text[starts[at[i]] : ends[at[i]]] for i in new})
            for i in new:
                ids[i] = self.known[keys[i]]
        return np.frombuffer(b"".join(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)) // 4, place, first

    def counts(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        _, lengths, place, first = self._words(column)
        return np.diff(np.concatenate([[0], np.cumsum(lengths[place])])[first])

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts end to end, and the offset of each text plus that of the end."""
        flat, lengths, place, first = self._words(column)
        at = np.cumsum(lengths) - lengths
        each = lengths[place]
        return flat[ragged(at[place], each)], np.concatenate([[0], np.cumsum(each)])[first]


def encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file; later tasks of a worker find its cache filled."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
