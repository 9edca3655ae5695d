"""The similarity join against all pairs in plain Python."""

import re

import numpy as np
import pytest

from tidecast.llm import similar_texts
from tidecast.llm.similar_texts import similar_text_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, text string, size string, grp string"


def prose(rng, n):
    """Random words, made up for the tests."""
    return [f"W{i}" for i in rng.integers(0, 5000, n)]


def edited(rng, words, edits):
    words = list(words)
    for at in rng.integers(0, len(words), edits):
        words[at] = f"x{rng.integers(1 << 30)}"
    return words


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def components(ids, texts):
    sets, label = [shingles(t) for t in texts], dict(zip(ids, ids))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and label[ids[i]] != label[ids[j]] and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((label[ids[i]], label[ids[j]]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(s), label[i]) for i, s in zip(ids, sets)}


@pytest.mark.parametrize("common", [1 << 20, 0])
def test_components_equal_all_pairs(spark, monkeypatch, common):
    monkeypatch.setattr(similar_texts, "COMMON", common)
    rng = np.random.default_rng(3)
    passage, family, texts = prose(rng, 60), prose(rng, 120), []
    for i in range(40):
        base = prose(rng, int(rng.integers(5, 150)))
        texts += [base, edited(rng, base, 1), edited(rng, base, 2), edited(rng, base, 4), base + ["end"]]
    texts += [edited(rng, family, int(rng.integers(1, 8))) for _ in range(80)]  # near and not so near copies
    texts += [prose(rng, 20) + passage + prose(rng, 20) for _ in range(60)]  # a passage in many texts
    texts += [family] * 50
    texts = [" ".join(t) for t in texts]
    texts += [None, "", " \n", "one", "ONE", "one two", "É é 漢字", "a b c d e", "A B  C\nd e", "same " * 3000, "x" * 50_000]
    ids = rng.permutation(len(texts)).tolist()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in zip(ids, texts)], COLUMNS).repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_text_components(docs).collect()}
    assert found == components(ids, texts)


def test_threshold_is_exact(spark):
    words = [f"w{i}" for i in range(13)]
    # 9 runs each, of which 8 are shared: 8 of 10; then 8 and 7 runs, of which 6 are shared: 6 of 9
    texts = [" ".join(words), " ".join(words[1:] + ["new"]), "a b c d e f g h i j k l", "b c d e f g h i j k z"]
    rows = similar_text_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 0, 2: 2, 3: 3}


def test_repeated_and_missing_ids_and_empty_table(spark):
    a, b = "a b c d e f", "u v w x y z"
    docs = spark.createDataFrame([(3, a), (5, a), (5, b), (7, b), (7, b), (None, a)], "doc_id long, text string")
    rows = similar_text_components(docs).collect()
    assert sorted(r.doc_id for r in rows) == [3, 5, 5, 7, 7] and {r.component_id for r in rows} == {3}
    assert similar_text_components(docs.limit(0)).count() == 0
