"""Quality measures, line removal, near duplicates, personal data and licence places against plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidecast.llm import near_duplicates, personal_data
from tidecast.llm.components import connected_components
from tidecast.llm.licenses import scan_licenses
from tidecast.llm.lines import drop_recurring_lines
from tidecast.llm.minimal_hash import MinimalHash
from tidecast.llm.personal_data import find_personal_data, mask_personal_data, pattern_spans, tagged_spans
from tidecast.llm.quality import MEASURES, group_fences, judge_quality, keep_good
from tidecast.llm.tagger import char_codes, fit_tagger, loss_and_gradients, new_params
from tidecast.llm.words import mix, word_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_docs string, key string"


def make(spark, texts, ids=None):
    """Documents with extra columns named like the operators' own."""
    rows = [(i if ids is None else ids[i], t, "en" if i % 3 else None, "a", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def prose(seed, n, words=400):
    """Random words, made up for the tests."""
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in rng.integers(0, words, n))


ODD = [None, "", " \t\n", "one", "é ü 漢字 \x1f", "x" * 50_000, "same same " * 3_000]


def test_quality_counts_equal_plain_counts(spark):
    part = prose(1, 12)
    texts = ODD + [f"{part}\n{prose(2, 40)}\n{part}\n#|$ <b>", "a b c d e f g h a b c d e f g h", prose(3, 5, 3), prose(4, 300, 4)]
    for row in judge_quality(make(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(runs)
        covered = {j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_thresholds_follow_the_source(spark):
    symbols = lambda i: " ".join(f"w{i}{j}$" for j in range(40))
    plain = spark.createDataFrame([(i, prose(i, 60), "en", "news") for i in range(250)]
                                  + [(1000 + i, symbols(i), "en", "prices") for i in range(250)]
                                  + [(2000, symbols("x"), "en", "news")], "doc_id long, text string, lang string, source string")
    rejected = [r.doc_id for r in judge_quality(plain).where("not kept").collect()]
    assert rejected == [2000]
    assert keep_good(plain).count() == 500
    assert judge_quality(plain.limit(0)).count() == 0


def test_quality_fences_move_smoothly_with_the_size_of_a_source(spark):
    sizes = {"news": 3000, "two": 2, "half": 100, "below": 199, "full": 200}
    rows = [("en", source, *[0.0 if source == "news" else 0.4] * len(MEASURES)) for source, n in sizes.items() for _ in range(n)]
    measures = spark.createDataFrame(rows, ["lang", "source", *MEASURES])
    high = {r.fence_source: r.symbol_share_fence.high for r in group_fences(measures).collect()}
    assert high["two"] < 0.06 < high["half"] < high["below"] < high["full"]
    assert high["full"] - high["below"] < 0.01


def plain_line_removal(docs, min_chars=20, min_docs=3):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= min_chars and len(holders[key(line)]) >= min_docs and max(holders[key(line)]) != i
    return {i: [line for line in (text or "").split("\n") if not gone(i, line)] for i, text in docs}


def test_recurring_lines_stay_in_the_last_document(spark):
    lines = [f"This is Line number {i}, É long enough" for i in range(30)] + ["short one", "", "ééééééééééé", "é" * 20]
    rng = np.random.default_rng(5)
    texts = ["\n".join(" " * int(rng.integers(3)) + lines[j].upper()[:1] + lines[j][1:] for j in rng.integers(0, 34, 12)) for _ in range(40)]
    docs = list(enumerate(ODD + texts))
    want = plain_line_removal(docs)
    got = drop_recurring_lines(make(spark, [t for _, t in docs]), counts=True)
    assert got.columns == [c.split()[0] for c in COLUMNS.split(", ")] + ["n_lines", "n_dropped"]
    for row in got.collect():
        assert (row.text or "") == "\n".join(want[row.doc_id])
        assert row.n_lines == len((docs[row.doc_id][1] or "").split("\n"))
        assert row.n_dropped == row.n_lines - len(want[row.doc_id])
    assert any(len(w) < 12 for w in want.values())


def test_lines_of_null_and_repeated_ids(spark):
    line = "a line that is long enough to count"
    docs = make(spark, [line, line, line, line + "\nb", "other"], [None, 7, 7, 3, None])
    assert sorted((r.doc_id or -1, r.text) for r in drop_recurring_lines(docs).collect()) == [
        (-1, ""), (-1, "other"), (3, "b"), (7, line), (7, line)]
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_minimal_hash_gives_each_key_one_slot():
    keys = mix(np.arange(5000))
    index = MinimalHash.build(keys)
    assert sorted(index.slots(keys)) == list(range(5000))
    assert index.bits.nbytes * 8 < 4 * 5000
    assert len(MinimalHash.build(keys[:0]).slots(keys)) == 5000


def test_signatures_estimate_weighted_jaccard():
    repeated = "a b c d e f g " * 30
    texts = [prose(1, 300), prose(1, 300).replace("w1", "v", 9), repeated, repeated + "a b c d e f g " * 12]
    words = next(word_slices(pa.array(texts)))
    rows, shingles, counts = near_duplicates.shingle_bags(words, 5)
    points = near_duplicates.bag_signatures(rows, shingles, counts, len(texts), 4096)
    bag = lambda i: (shingles[rows == i], counts[rows == i])
    for a, b in ((0, 1), (2, 3), (0, 2)):
        exact = near_duplicates.weighted_jaccard(*bag(a), *bag(b))
        assert abs(exact - (points[a] == points[b]).mean()) < 0.035


def edited_apart(n, seed):
    """Made-up texts that drift from one base, so that many pairs lie just above or below the limit."""
    rng = np.random.default_rng(seed)
    base, texts = [f"w{i}" for i in range(120)], []
    for i in range(n):
        words = list(base if i % 3 else texts[rng.integers(len(texts))].split() if texts else base)
        for at in rng.integers(0, len(words), rng.integers(1, 6)):
            words[at] = f"x{rng.integers(10**9)}"
        texts.append(" ".join(words))
    return texts


def test_links_between_edited_copies_are_all_found(spark, monkeypatch):
    texts = edited_apart(150, 5)
    bags = [Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in map(str.split, texts)]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total() and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert 1 < len(set(label)) < len(texts)
    for cell in (near_duplicates.CELL_BYTES, 20_000):  # whole buckets, then buckets dealt into several blocks
        monkeypatch.setattr(near_duplicates, "CELL_BYTES", cell)
        got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(make(spark, texts)).collect()}
        assert [got[i] for i in range(len(texts))] == label


def test_near_duplicates_form_classes(spark):
    edit = lambda text, at: " ".join("new" if i == at else w for i, w in enumerate(text.split(" ")))
    base = [prose(i, 200, 5000) for i in range(20)]
    texts = ODD + base + [edit(t, 50) for t in base[:10]] + [base[3]] * 30 + [edit(base[4], i) for i in range(0, 200, 4)]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(make(spark, texts)).collect()}
    n = len(ODD)
    assert set(got) == set(range(len(texts)))
    assert got[1] == 0 and all(got[i] == i for i in range(2, n + 20))  # null and empty are equal
    assert [got[i] for i in range(n + 20, n + 30)] == list(range(n, n + 10))
    assert {got[i] for i in range(n + 30, n + 60)} == {n + 3}
    assert {got[i] for i in range(n + 60, len(texts))} == {n + 4}
    kept = near_duplicates.keep_one_of_each(make(spark, texts))
    assert kept.count() == n + 19 and kept.columns == make(spark, texts).columns


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


# Addresses and numbers below are made up for the tests.
@pytest.mark.parametrize("text, found", [
    ("a.b@c.example.com, x@y z@w.de.", ["a.b@c.example.com", "z@w.de"]),
    ("a@b.c_d@e.f @g.h i@@j.k", ["a@b.c", "_d@e.f"]),
    ("10.0.0.1 and 1.2.3.256 or 1.2.3.4.5.6.7.8", ["10.0.0.1", "1.2.3.4", "5.6.7.8"]),
    ("card 4111 1111-1111 1111 not 4111 1111 1111 1112", ["4111 1111-1111 1111"]),
    ("+1 (234) 567-8901, +12 3", ["+1 (234) 567-8901"]),
])
def test_patterns(text, found):
    assert [text[s:e] for s, e, _ in pattern_spans(text)] == found


def test_patterns_stay_linear():
    assert pattern_spans("a" * 200_000 + "@ " + "1" * 200_000 + "." + "+" * 1000) == []


def test_tagger_gradients_and_training():
    rng = np.random.default_rng(1)
    params = {k: v.astype(np.float64) for k, v in new_params(3, 4, 0).items()}
    codes, tags = rng.integers(0, 129, (7, 5)), rng.integers(0, 3, (7, 5))
    _, grads = loss_and_gradients(params, codes, tags)
    for name in ("transitions", "forward_state", "backward_state", "forward_out"):
        at = (1, 2)
        loss = []
        for shift in (1e-3, -1e-3):
            moved = params | {name: params[name].copy()}
            moved[name][at] += shift
            loss.append(loss_and_gradients(moved, codes, tags)[0])
        assert abs((loss[0] - loss[1]) / 2e-3 - grads[name][at]) < 1e-3
    number = lambda: "".join(map(str, rng.integers(0, 10, 3)))
    texts = [f"see mail{number()}@host.example.org now" if i % 2 else f"see about {number()} things" for i in range(300)]
    windows = [personal_data._windows(t)[1][0] for t in texts]
    labels = [personal_data._tags_of(pattern_spans(t), len(t))[:96] for t in texts]
    fitted = fit_tagger(np.stack(windows[:200]), np.stack(labels[:200]), 5, epochs=12)
    hits = [found == pattern_spans(t) for t, found in zip(texts[200:], tagged_spans(texts[200:], fitted))]
    assert np.mean(hits) > 0.9


def test_personal_data_is_masked(spark):
    texts = ODD + ["Write to jo.1@mail.example.com or +1 (234) 567-8901."] * 3
    docs = make(spark, texts)
    found = {r.doc_id: r for r in find_personal_data(docs, None).collect()}
    assert [s.kind for s in found[len(ODD)].spans] == ["email", "phone"]
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[len(ODD)] == "Write to <email> or <phone>."
    assert [masked[i] for i in range(len(ODD))] == ODD
    assert mask_personal_data(docs.limit(0)).count() == 0


def test_tagger_learns_from_distinct_windows(spark, monkeypatch):
    # made-up addresses, each text with many copies
    docs = make(spark, [f"mail{i}@host.example.org" if i % 2 else f"about {i} things" for i in range(200)] * 20)
    drawn = []
    monkeypatch.setattr(personal_data, "fit_tagger", lambda codes, tags, n: drawn.append((codes, tags)))
    personal_data.learn_tagger(docs, windows=100)
    codes, tags = drawn[0]
    assert len(np.unique(codes, axis=0)) == len(codes) == 100
    assert tags.any(axis=1).sum() == 50


def test_license_places(spark):
    texts = ODD + ["Licensed under CC BY-NC 4.0. MIT License. GNU General Public License version 3 or later; cc-by",
                   "All rights reserved. all RIGHTS reserved", "Released under the Apache License, Version 2.0", "license " * 3000]
    rows = {r.doc_id: r for r in scan_licenses(make(spark, texts)).collect()}
    first = rows[len(ODD)]
    assert (first.n_base, first.first_word, first.last_word, first.base_labels) == (3, 2, 17, "cc-by,gpl")
    assert first.labels == "cc-by,cc-by-nc-4.0,gpl,gpl-3.0+,licensed,mit" and first.score == 1.0
    assert (rows[len(ODD) + 1].n_base, rows[len(ODD) + 1].last_word, rows[len(ODD) + 1].labels) == (2, 3, "reserved")
    assert "apache-2.0" in rows[len(ODD) + 2].labels
    assert rows[0].n_words == 0 and rows[0].first_word is None and rows[0].score == 0.0
    assert rows[4].n_words == 2
