"""Draw documents that resemble a target collection, by importance weights of hashed word runs.

Runs of one to three words are counted in buckets by their CRC-32, over all
documents and over the target texts. A run that is more frequent in the target
than in the documents adds to a document's weight. Seeded Gumbel noise on the
weights turns the highest scores into a draw without replacement.

CRC-32 is linear: the checksum of a span is the XOR of what each byte adds at
its distance from the span's end, and of a constant for the span's length. All
spans of a slice of text are thus hashed by table look-ups and one XOR per word.
Spans longer than the table are folded block by block.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.storage import stored
from tidecast.llm.words import text_slices
from tidecast.operators.ordering import global_position

RUNS = 3
REACH = 256  # distances from a span's end that the table covers
SLICE_BYTES = 1 << 20

# letters in lower case, digits and all bytes of other characters; 0 stands between words
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[65:91] += 32
_LETTER[[x for x in range(128) if not chr(x).isalnum()]] = 0


def _by_distance() -> np.ndarray:
    """What each byte adds at each distance from the end; the last row, for distance -1, adds nothing."""
    table = np.zeros((REACH + 1, 256), dtype=np.uint32)
    zero = zlib.crc32(b"\0")
    table[0] = [zlib.crc32(bytes([b])) ^ zero for b in range(256)]
    for d in range(1, REACH):
        table[d] = table[0][table[d - 1] & 0xFF] ^ (table[d - 1] >> np.uint32(8))
    return table


_TABLE = _by_distance()
_ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], dtype=np.uint32)


def long_checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of spans of any length: blocks of the table's reach, from a shorter first one on."""
    first = (end - start - 1) % REACH + 1
    state = _ZEROS[first] ^ np.uint32(0xFFFFFFFF)
    at, until = start.copy(), start + first
    going = np.arange(len(start))
    while len(going):
        sizes = until[going] - at[going]
        begins = np.cumsum(sizes) - sizes
        places = np.repeat(at[going] - begins, sizes) + np.arange(sizes.sum())
        distance = np.repeat(until[going], sizes) - places - 1
        state[going] ^= np.bitwise_xor.reduceat(_TABLE[distance, data[places]], begins)
        going = going[until[going] < end[going]]
        # what stands in the register moves on by a block: its four bytes act as the block's first ones
        held = state[going]
        state[going] = (_TABLE[REACH - 1, held & 0xFF] ^ _TABLE[REACH - 2, (held >> 8) & 0xFF]
                        ^ _TABLE[REACH - 3, (held >> 16) & 0xFF] ^ _TABLE[REACH - 4, held >> 24])
        at[going], until[going] = until[going], until[going] + REACH
    return state ^ np.uint32(0xFFFFFFFF)


def run_checksums(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text, and for runs of 1, 2 and 3 words their texts' rows and CRC-32 values.

    Words are joined by one space. ``offsets`` mark the texts in ``data``.
    """
    letters = _LETTER[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    inside = letters > 0
    start = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1]))) if len(data) else np.zeros(0, int)
    end = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1 if len(data) else start
    row = np.searchsorted(offsets, start, side="right") - 1
    words = np.bincount(row, minlength=len(offsets) - 1)
    if not len(start):
        return words, [(row, np.zeros(0, np.uint32))] * RUNS

    size = end - start + 1  # with the space after the word
    begins = np.cumsum(size) - size
    place = np.arange(size.sum())
    text = letters[np.minimum(np.repeat(start - begins, size) + place, len(data) - 1)]
    text[begins + size - 1] = 32
    last = begins + size - 2
    parts = []
    for later in range(RUNS):  # a word's share in a span that ends so many words later
        until = np.append(last[later:], np.full(min(later, len(last)), last[-1]))
        distance = np.minimum(np.repeat(until, size) - place, REACH - 1)
        parts.append(np.bitwise_xor.reduceat(_TABLE.ravel()[distance * 256 + text], begins))

    found = []
    for run in range(1, RUNS + 1):
        first = np.flatnonzero(row[:len(row) - run + 1] == row[run - 1:]) if len(row) >= run else np.zeros(0, int)
        length = last[first + run - 1] + 1 - begins[first]
        sums = _ZEROS[np.minimum(length, REACH)]
        for i in range(run):
            sums = sums ^ parts[run - 1 - i][first + i]
        long = np.flatnonzero(length > REACH)
        if len(long):
            sums[long] = long_checksums(text, begins[first[long]], last[first[long] + run - 1] + 1)
        found.append((row[first], sums))
    return words, found


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, offsets, data in text_slices(batch.column(0), SLICE_BYTES):
                for _, sums in run_checksums(offsets, data)[1]:
                    total += np.bincount(sums % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the smoothed log ratio of each bucket's share in the target and in the source, rounded down."""
    s, t = source.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def _noise(key: Column, seed: int) -> Column:
    """A thousand times standard Gumbel noise drawn from the key's hash, rounded down."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + F.lit(0.5)) / F.lit(4294967296.0))))


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, least_words: int = 20,
                     buckets: int = 10_000) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. Of the documents
    with at least ``least_words`` words, ``percent`` in a hundred, rounded down, are
    drawn: those with the highest scores, ties to the smaller id. ``rank`` counts
    them from 1 and is null for all others. Words are runs of letters A to Z in
    either case, digits and characters outside ASCII; null texts have none. Rows of
    one id are documents of their own with the same noise. A document without an
    id has no score and is not drawn. Empty tables are counted as having no runs.
    """
    gains = bucket_gains(_bucket_counts(docs, buckets), _bucket_counts(target, buckets))

    def weigh(batches):
        for batch in batches:
            n_words, features, weights = [], [], []
            for first, last, offsets, data in text_slices(batch.column(1), SLICE_BYTES):
                words, runs = run_checksums(offsets, data)
                rows = np.concatenate([r for r, _ in runs])
                gain = gains[np.concatenate([s for _, s in runs]) % np.uint32(buckets)]
                n_words.append(words)
                features.append(np.bincount(rows, minlength=last - first))
                weights.append(np.bincount(rows, gain, last - first).astype(np.int64))
            column = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), column(n_words), column(features), column(weights)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "importance")
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    total, eligible = scored.agg(F.count(F.lit(1)), F.count_if(able)).first()
    ordered = global_position(scored, [F.when(able, 0).otherwise(1), -F.col("score"), "doc_id", "n_features", "weight"], total=total)
    drawn = F.when(F.col("position") <= percent * eligible // 100, F.col("position"))
    return ordered.select("doc_id", "n_features", "weight", "score", drawn.alias("rank"))
