"""Passage removal against a dictionary of all runs."""

import numpy as np

from tests.llm.test_cleaning import ODD, WORD, make, prose
from tidecast.llm.passages import drop_repeated_passages


def plain_removal(docs, window=20):
    """The kept words of each document."""
    first, out = {}, {}
    for i, text in sorted(docs):
        words = WORD.findall(text or "")
        covered = set()
        for at in range(len(words) - window + 1):
            if first.setdefault(tuple(words[at:at + window]), (i, at)) != (i, at):
                covered.update(range(at, at + window))
        out[i] = [w for j, w in enumerate(words) if j not in covered]
    return out


def test_earlier_passages_are_removed(spark):
    rng = np.random.default_rng(3)
    shared = [prose(100 + i, int(n)) for i, n in enumerate(rng.integers(18, 80, 12))]
    texts = ODD + [" ".join(x for j in rng.integers(0, 12, 3) for x in (prose(int(rng.integers(1 << 30)), 15), shared[j]))
                   for _ in range(60)] + [prose(7, 90)] * 5 + ["a b " * 40]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    want = plain_removal(docs)
    got = drop_repeated_passages(make(spark, [t for _, t in docs], [i for i, _ in docs]).repartition(6), counts=True).collect()
    assert len(got) == len(texts)
    for row in got:
        assert (row.text or "").split(" ") == (want[row.doc_id] or [""])
        assert row.n_words - row.n_removed == len(want[row.doc_id])
    assert sum(r.n_removed for r in got) > 3000


def test_repeated_ids_and_empty_tables(spark):
    text = prose(1, 40)
    got = drop_repeated_passages(make(spark, [text, text, text, None], [5, 5, None, 6])).collect()
    assert sorted((r.doc_id or -1, r.text) for r in got if r.doc_id != 6) == [(-1, text), (5, ""), (5, "")]
    assert drop_repeated_passages(make(spark, [text]).limit(0)).count() == 0
