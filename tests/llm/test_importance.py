"""Run checksums, weights and draws against zlib and plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from tidecast.llm.importance import resample_towards, run_checksums
from tidecast.llm.words import text_slices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs(text):
    words = WORD.findall((text or "").translate(LOWER))
    return words, [" ".join(words[i:i + n]).encode() for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def prose(seed, n, words=50):
    """Random words, made up for the tests."""
    return " ".join(f"W{i}" for i in np.random.default_rng(seed).integers(0, words, n))


ODD = [None, "", " .\n", "One", "one two", "ÉCOLE é 漢字-漢字\x7f!", "x" * 70_000, "a " + "y" * 255 + " b " + "z" * 256 + " c", "end"]


def test_checksums_equal_zlib():
    texts = ODD + [prose(1, 400), "A" * 1000 + " " + "b" * 513]
    for limit in (1, 1 << 20):
        for first, last, offsets, data in text_slices(pa.array(texts), limit):
            words, found = run_checksums(offsets, data)
            for i, text in enumerate(texts[first:last]):
                assert words[i] == len(runs(text)[0])
                assert [int(c) for row, sums in found for c in sums[row == i]] == [zlib.crc32(x) for x in runs(text)[1]]


def test_draw_equals_plain_python(spark):
    texts = ODD + [prose(i, 15 + i % 40, 20 if i % 4 else 500) for i in range(300)] + [prose(7, 30)] * 60
    wanted = [prose(i, 60, 20) for i in range(20)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, rank string, score string")
    target = spark.createDataFrame([(t, 1) for t in wanted], "text string, doc_id int")
    count = lambda rows: Counter(zlib.crc32(x) % 10_000 for t in rows for x in runs(t)[1])
    s, t = count(texts), count(wanted)
    total = lambda c: sum(c.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total(s) / ((s[b] + 1) * total(t))))
    expected = {}
    for i, text in enumerate(texts):
        words, found = runs(text)
        weight = sum(gain(zlib.crc32(x) % 10_000) for x in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(found), weight, score, len(words) >= 20]
    able = sorted((i for i, e in expected.items() if e[3]), key=lambda i: (-expected[i][2], i))
    drawn = {i: n for n, i in enumerate(able[:5 * len(able) // 100], 1)}
    rows = resample_towards(docs, target).collect()
    assert len(rows) == len(texts) and drawn
    for r in rows:
        assert [r.n_features, r.weight, r.score, r["rank"]] == [*expected[r.doc_id][:3], drawn.get(r.doc_id)]


def test_empty_tables_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, prose(1, 30)), (1, prose(1, 30)), (None, prose(2, 30))], "doc_id long, text string")
    assert resample_towards(docs.limit(0), docs.limit(0)).count() == 0
    rows = resample_towards(docs, docs.limit(0), percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in rows) == [(0, 0), (1, 1), (1, 2)]
