"""Token ids of whole text columns.

Most words of a corpus repeat, so texts are split at white space, and each word
new to the Python worker is encoded once. Known words lie in flat arrays, sorted
by a 64-bit hash: a few bytes a word, where dictionaries would take hundreds.
That gives the tokenizer's own result as long as it never looks across white
space, or across the marks that end a word.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tidecast.llm.words import Words, word_slices

KNOWN_WORDS = 1_500_000  # before the half not seen lately is let go
ENCODED_AT_ONCE = 8192  # words; the tokenizer's own results take about a kilobyte each
SLICE_BYTES = 1 << 20
_MARK = np.isin(np.arange(256), list(b".,;:!?"))
_ALNUM = np.array([i < 128 and chr(i).isalnum() for i in range(256)])
_LETTER = np.array([i < 128 and chr(i).isalpha() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class WordTokenizer:
    """Encodes Arrow text columns with a tokenizer file that drops white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self._encode(["a b\tc\n", " "]) != [[*self._encode(["a b\tc"])[0]], []]:
            raise ValueError("this tokenizer gives white space tokens of its own")
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.folds = self._encode(["ABCDEFGHIJKLMNOPQRSTUVWXYZ"]) == self._encode(["abcdefghijklmnopqrstuvwxyz"])
        # ids that end a word, if the tokenizer marks them
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.array([bool(suffix) and (self.tokenizer.id_to_token(i) or "").endswith(suffix)
                              for i in range(self.tokenizer.get_vocab_size())])
        self.ids = np.zeros(0, self.dtype)  # of all known words, one after another
        # hash, place and number of ids, and the slice that held the word last
        self.known, self.begin, self.size, self.seen = (np.zeros(0, t) for t in (np.uint64, np.int64, np.int32, np.int64))
        self.slices = 0

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids. Words of plain letters go in as one text, which takes half the time."""
        size = words.end - words.start
        begin = np.cumsum(size + 1) - size - 1
        text = words.data[np.minimum(np.repeat(words.start - begin, size + 1) + np.arange((size + 1).sum()), len(words.data) - 1)]
        text[begin + size] = 32
        text = text.tobytes().decode()
        if text.isascii() and text.replace(" ", "").isalpha():
            ids = np.array(self._encode([text])[0], self.dtype)
            ends = np.flatnonzero(self.last[ids])
            if len(ends) == len(size):
                return np.diff(ends, prepend=-1), ids
        found = self._encode(text.split(" ")[:-1])
        return np.array([len(x) for x in found], np.int64), np.array([i for x in found for i in x], self.dtype)

    def _pieces(self, words: Words) -> Words:
        """Words, with the marks after a letter or digit as words of their own, so that words differ less."""
        data = _LOWER[words.data] if self.folds else words.data
        if not len(words.start):
            return words._replace(data=data)
        core = np.maximum.accumulate(np.where(_MARK[data], -1, np.arange(len(data))))[words.end - 1] + 1
        split = np.flatnonzero((core > words.start) & (core < words.end) & _ALNUM[data[core - 1]])
        start, end = np.insert(words.start, split + 1, core[split]), np.insert(words.end, split, core[split])
        row = np.insert(words.row, split, words.row[split])
        return words._replace(data=data, row=row, start=start, end=end, counts=np.bincount(row, minlength=len(words.counts)))

    def _forget(self) -> None:
        """Let go of the words not seen for longest."""
        keep = np.sort(np.argsort(self.seen, kind="stable")[-(KNOWN_WORDS // 2):])
        self.known, self.seen, sizes = self.known[keep], self.seen[keep], self.size[keep]
        begin = np.cumsum(sizes) - sizes
        self.ids = self.ids[np.repeat(self.begin[keep] - begin, sizes) + np.arange(sizes.sum())]
        self.begin, self.size = begin, sizes

    def _places(self, words: Words, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Where the words of the sorted ``hashes`` are known; new ones are encoded. ``first`` has a word for each."""
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, 0)[at] != hashes if len(self.known) else np.ones(len(hashes), bool))
        if len(new):
            letters = np.append(0, np.cumsum(_LETTER[words.data]))
            start, end = words.start[first[new]], words.end[first[new]]
            plain = letters[end] - letters[start] == end - start
            order = np.argsort(~plain, kind="stable")  # plain words first
            cuts = [*range(0, plain.sum(), ENCODED_AT_ONCE), *range(plain.sum(), len(new), ENCODED_AT_ONCE), len(new)]
            parts = [self._encode_words(words._replace(start=start[order[a:b]], end=end[order[a:b]])) for a, b in zip(cuts, cuts[1:])]
            sizes, begin = np.zeros(len(new), np.int32), np.zeros(len(new), np.int64)
            sizes[order] = np.concatenate([n for n, _ in parts])
            begin[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
            self.ids = np.concatenate([self.ids, *(ids for _, ids in parts)])
            self.known, self.begin, self.size, self.seen = (
                np.insert(old, at[new], x) for old, x in ((self.known, hashes[new]), (self.begin, begin), (self.size, sizes), (self.seen, 0)))
            at = np.searchsorted(self.known, hashes)
        self.seen[at] = self.slices
        return at

    def encode(self, column: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian bytes; a null text has none."""
        out = []
        for words in word_slices(column, SLICE_BYTES):
            self.slices += 1
            if len(self.known) > KNOWN_WORDS:
                self._forget()
            words = self._pieces(words)
            hashes, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
            at = self._places(words, hashes, first)[which]
            ends = np.append(0, np.cumsum(self.size[at]))
            ids = self.ids[np.repeat(self.begin[at] - ends[:-1], self.size[at]) + np.arange(ends[-1])]
            cuts = ends[np.append(0, np.cumsum(words.counts))].tolist()
            out += [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        return out


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once in each Python worker."""
    return WordTokenizer(path)
