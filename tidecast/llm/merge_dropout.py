"""SentencePiece encoding with seeded merge-dropout, and its exact decoding.

BPE joins the best-scored neighbouring pieces until none is left. Here a keyed
hash skips a share of the candidate merges, anew for every occurrence of a word,
so one word gets many segmentations that all decode to the same text. No piece
reaches from one word into the next, so words are segmented apart, many at a time
in numpy. A word that recurs in a slice of text is merged once without skips; only
occurrences that skip a merge on that way are merged on their own.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidecast.llm.words import mix, text_slices

SPACE = "▁"  # stands for a space in pieces
LONG = 48  # characters; longer words go through a queue one by one


class PieceCoder:
    """Encodes and decodes with the pieces and scores of a SentencePiece BPE model that has byte pieces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        plain = {p: i for i, p in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.first_byte = names.index("<0x00>")
        self.bytes = [bytes([i - self.first_byte]) if model.is_byte(i) else p.replace(SPACE, " ").encode() if p in plain else b""
                      for i, p in enumerate(names)]
        self.char_ids = np.full(0x110000, -1, dtype=np.int64)
        for piece, i in plain.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        self.char_ids[ord(" ")], self.char_ids[ord(SPACE)] = self.char_ids[ord(SPACE)], -1
        # every way to join two pieces into a third, sorted for searching
        joins = {plain[p[:i]] << 32 | plain[p[i:]]: j for p, j in plain.items() for i in range(1, len(p))
                 if p[:i] in plain and p[i:] in plain}
        self.pairs = np.array(sorted(joins), dtype=np.int64)
        self.joined = np.array([joins[p] for p in self.pairs.tolist()], dtype=np.int64)
        scores = np.array([model.get_score(i) for i in range(n)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair joins into, or -1."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[at] == pair), self.joined[at], -1)

    def _segment(self, ids: np.ndarray, word: np.ndarray, place: np.ndarray, key: np.ndarray,
                 dropout: float) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        """Merge the characters of all words, one merge in each word at a time.

        Piece, word and place of what is left; word and span of each merge made.
        """
        done, merges, end = [(ids[:0], word[:0], place[:0])], [(word[:0], place[:0])], place + 1
        limit = np.uint64(int(dropout * 2**32))
        none = np.int64(1) << 62
        joined, order, changed = np.full(len(ids), -1), np.full(len(ids), none), np.arange(len(ids))
        while len(ids):
            order[changed] = none
            at = changed[changed < len(ids) - 1]
            at = at[word[at] == word[at + 1]]
            joined[at] = self._join(ids[at], ids[at + 1])
            at = at[joined[at] >= 0]
            if limit:
                span = place[at] << 42 | place[at + 1] << 21 | end[at + 1]
                at = at[mix(key[word[at]] ^ mix(span)) >> np.uint64(32) >= limit]
            order[at] = self.rank[joined[at]] << 32 | place[at]
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.repeat(np.minimum.reduceat(order, starts), sizes)
            going = best < none
            left = np.flatnonzero(~going)
            done.append((ids[left], word[left], place[left]))
            win = np.flatnonzero(going & (order == best))
            merges.append((word[win], place[win] << 42 | place[win + 1] << 21 | end[win + 1]) if len(win) else merges[0])
            ids[win], end[win] = joined[win], end[win + 1] if len(win) else 0
            going[win + 1] = False
            left = np.flatnonzero(going)
            ids, word, place, end, joined, order = (x[left] for x in (ids, word, place, end, joined, order))
            changed = np.searchsorted(left, win)  # only these and their left neighbours can join anew
            changed = np.concatenate([changed, changed[changed > 0] - 1])
        ids, word, place = (np.concatenate(c) for c in zip(*done))
        order = np.lexsort((place, word))
        return (ids[order], word[order], place[order]), tuple(np.concatenate(c) for c in zip(*merges))

    def _segment_long(self, ids: list[int], key: np.uint64, dropout: float) -> tuple[list[int], list[int]]:
        """The same for one long word, with its candidate merges in a queue."""
        n, limit = len(ids), int(dropout * 2**32)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(lefts: list[int]) -> None:
            lefts = [i for i in lefts if i >= 0 and ends[i] < n]
            if not lefts:
                return
            rights = [ends[i] for i in lefts]
            joined = self._join(np.array([ids[i] for i in lefts]), np.array([ids[j] for j in rights]))
            span = np.array([i << 42 | j << 21 | ends[j] for i, j in zip(lefts, rights)], dtype=np.uint64)
            skipped = mix(key ^ mix(span)) >> np.uint64(32) < np.uint64(limit)
            for i, j, piece, skip in zip(lefts, rights, joined.tolist(), skipped.tolist()):
                if piece >= 0 and not skip:
                    heapq.heappush(queue, (int(self.rank[piece]), i, j, ends[j], piece))

        offer(list(range(n)))
        live = [True] * n
        while queue:
            _, left, right, end, piece = heapq.heappop(queue)
            if live[left] and ends[left] == right and live[right] and ends[right] == end:
                ids[left], ends[left], live[right] = piece, end, False
                if end < n:
                    before[end] = left
                offer([before[left], left])
        places = [i for i in range(n) if live[i]]
        return [ids[i] for i in places], places

    def encode(self, column: pa.Array, seed: int = 0, dropout: float = 0.1) -> list[np.ndarray]:
        """The piece ids of each text; an empty or null text has none. ``dropout`` 0 gives the model's own encoding."""
        out: list[np.ndarray] = []
        for _, _, offsets, data in text_slices(column):
            texts = [data[a:b].tobytes().decode() for a, b in zip(offsets, offsets[1:])]
            chars = np.frombuffer("".join(" " + t if t else "" for t in texts).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
            if not len(chars):
                out += [np.zeros(0, np.int64)] * len(texts)
                continue
            lengths = np.array([len(t) + 1 if t else 0 for t in texts])
            edge = np.zeros(len(chars) + 1, dtype=bool)
            edge[np.cumsum(lengths) - lengths] = edge[-1] = True
            space = chars == 32
            starts = np.flatnonzero(edge[:-1] | (space & ~np.append(True, space[:-1])))
            sizes = np.diff(np.append(starts, len(chars)))
            place = np.arange(len(chars)) - np.repeat(starts, sizes)
            content = np.add.reduceat((chars + 1).astype(np.uint64) * (mix(np.arange(sizes.max())) | np.uint64(1))[place], starts)
            text_of = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, np.append(0, np.cumsum(lengths)))))
            first = np.flatnonzero(np.append(True, text_of[1:] != text_of[:-1]))
            per_text = np.diff(np.append(first, len(starts)))
            number = (np.arange(len(starts)) - np.repeat(first, per_text)).astype(np.uint64)  # of the word in its text
            text_key = mix(np.bitwise_xor.reduceat(mix(content + number), first))
            key = mix(np.repeat(mix(text_key ^ mix(seed)), per_text) + number)
            ids, counts, which = self._occurrences(chars, starts, sizes, content, key, dropout)
            ends = np.cumsum(counts[which])
            at = np.arange(ends[-1]) + np.repeat((np.cumsum(counts) - counts)[which] - ends + counts[which], counts[which])
            cuts = np.append(0, ends)[np.searchsorted(text_of, np.arange(1, len(texts)))]
            out += np.split(ids[at], cuts)
        return out

    def _occurrences(self, chars, starts, sizes, content, key, dropout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of segmentations, one after another, how many each has, and which one each word takes."""
        _, first, which, times = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
        # nothing is shared by words that occur once, and a long word nearly always skips some merge
        shared = (times > 1) & (sizes[first] <= LONG) | (dropout == 0)
        first, which = first[shared], np.where(shared, np.cumsum(shared) - 1, -1)[which]
        ids, counts, (merged, span) = self._words(chars, starts[first], sizes[first], key[first], 0)
        if not dropout:
            return ids, counts, which
        span = mix(span[np.argsort(merged, kind="stable")])
        merges = np.bincount(merged, minlength=len(first))
        plain = np.flatnonzero(np.where(which >= 0, merges[which], 0)) if len(first) else first
        if len(plain):
            n = merges[which[plain]]
            begin = np.cumsum(n) - n
            at = np.arange(n.sum()) + np.repeat((np.cumsum(merges) - merges)[which[plain]] - begin, n)
            skipped = mix(np.repeat(key[plain], n) ^ span[at]) >> np.uint64(32) < np.uint64(int(dropout * 2**32))
            which[plain[np.logical_or.reduceat(skipped, begin)]] = -1
        own = np.flatnonzero(which < 0)
        more, more_counts, _ = self._words(chars, starts[own], sizes[own], key[own], dropout)
        which[own] = len(first) + np.arange(len(own))
        return np.concatenate([ids, more]), np.concatenate([counts, more_counts]), which

    def _words(self, chars, starts, sizes, key, dropout) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
        """Ids of the words at ``starts``, one after another, how many each has, and the merges of all but long words."""
        short = np.flatnonzero(sizes <= LONG)
        word = np.repeat(short, sizes[short])
        place = np.arange(len(word)) - np.repeat(np.cumsum(sizes[short]) - sizes[short], sizes[short])
        left, merges = self._segment(self.char_ids[chars[starts[word] + place]], word, place, key, dropout)
        parts = [left]
        for w in np.flatnonzero(sizes > LONG).tolist():
            found, places = self._segment_long(self.char_ids[chars[starts[w]:starts[w] + sizes[w]]].tolist(), key[w], dropout)
            parts.append((np.array(found), np.full(len(found), w), np.array(places)))
        ids, word, place = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(word, kind="stable")
        ids, word, place = ids[order], word[order], place[order]
        # characters without a piece become the pieces of their bytes
        odd = chars[starts[word] + place]
        spelt = {c: chr(c).encode() for c in np.unique(odd[ids < 0]).tolist()}
        times = np.ones(len(ids), dtype=np.int64)
        times[ids < 0] = [len(spelt[c]) for c in odd[ids < 0].tolist()]
        flat = np.repeat(ids, times)
        flat[flat < 0] = self.first_byte + np.frombuffer(b"".join(spelt[c] for c in odd[ids < 0].tolist()), np.uint8)
        return flat, np.bincount(word, weights=times, minlength=len(starts)).astype(np.int64), merges

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))[1:].decode()


def encode_documents(docs: DataFrame, path: str, seed: int, dropout: float = 0.1) -> DataFrame:
    """``doc_id``, the ``ids`` of one segmentation and whether they decode to the text.

    ``path`` is a SentencePiece BPE model with byte pieces. A null text is
    empty and has no ids. Equal texts get equal ids for one seed.
    """
    def encode(batches):
        coder = piece_coder(path)
        for batch in batches:
            ids = coder.encode(batch.column(1), seed, dropout)
            same = [coder.decode(x) == (t or "") for x, t in zip(ids, batch.column(1).to_pylist())]
            flat = np.concatenate([*ids, np.zeros(0, np.int64)]).astype(np.int32)
            ends = np.cumsum([0] + [len(x) for x in ids]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(same, pa.bool_())],
                ["doc_id", "ids", "lossless"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, lossless boolean")


@lru_cache(maxsize=2)
def piece_coder(path: str) -> PieceCoder:
    """The coder of a model file, loaded once in each Python worker."""
    return PieceCoder(path)
