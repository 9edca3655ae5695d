"""Remove passages that stand earlier in the corpus, word by word.

Documents pick a few short phrases each, by smallest hash among neighbours, so
that every run of ``window`` words holds at least one and equal runs hold the
same. Phrases found twice or more go back to the documents that picked them. For
each block of documents these phrases form one Aho-Corasick automaton, through
which the block's texts stream; every place it finds marks the runs around it.
Marked runs are then compared across the corpus, and all but the first of equal
runs are taken out.

So an automaton only holds phrases that its documents can contain, and a block
has the same size however large the corpus is.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.storage import free_name
from tidecast.llm.words import mix, window_hashes, word_slices

PHRASE = 5  # words
NO_ID = -(1 << 63)  # stands for a null document id
WHOLE = -1  # place that stands for all of a text


def picked_phrases(hashes: np.ndarray, row: np.ndarray, window: int) -> np.ndarray:
    """Places of the phrases with the smallest hash in each run of ``window`` words of one text."""
    value = window_hashes(hashes, PHRASE)
    place, reach, span = np.arange(len(value)), 1, window - PHRASE + 1
    while reach < span:
        step = min(reach, span - reach)
        n = max(len(value) - step, 0)
        later = value[step:] < value[:n]
        value, place = np.where(later, value[step:], value[:n]), np.where(later, place[step:], place[:n])
        reach += step
    whole = row[:len(place)] == row[window - 1:] if len(row) >= window else np.zeros(0, bool)
    return np.unique(place[whole])


def _phrases(docs: DataFrame, window: int) -> DataFrame:
    """Each document's picked phrases: hash, word place and how often the document picks them."""
    def pick(batches):
        for batch in batches:
            for words in word_slices(batch.column(1)):
                hashes = words.hashes()
                place = picked_phrases(hashes, words.row, window)
                row, phrase = words.row[place], window_hashes(hashes, PHRASE)[place]
                _, first, times = np.unique(mix(row.astype(np.uint64)) ^ phrase, return_index=True, return_counts=True)
                before = np.cumsum(words.counts) - words.counts
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row[first] + words.first)), pa.array(phrase[first].view(np.int64)),
                     pa.array((place - before[row])[first].astype(np.int32)), pa.array(times.astype(np.int32))],
                    ["doc", "phrase", "place", "times"])

    return docs.mapInArrow(pick, "doc long, phrase long, place int, times int")


def phrase_places(texts: list[bytes], places: list[list[int]]) -> list[np.ndarray]:
    """Word places in each text of all phrases that start at ``places`` in any of them, by one automaton."""
    words = [t.split() for t in texts]
    automaton = ahocorasick.Automaton()
    for text, starts in zip(words, places):
        for start in starts:
            phrase = (b" " + b" ".join(text[start:start + PHRASE]) + b" ").decode("latin-1")
            automaton.add_word(phrase, len(phrase))
    automaton.make_automaton()
    out = []
    for text in words:
        spaces = np.cumsum([0] + [len(w) + 1 for w in text])  # the space before each word
        line = (b" " + b" ".join(text) + b" ").decode("latin-1")
        found = np.array([end - size + 1 for end, size in automaton.iter(line)], dtype=np.int64)
        out.append(np.searchsorted(spaces, found))
    return out


def _recurring_runs(docs: DataFrame, window: int) -> DataFrame:
    """Runs around recurring phrases: hash, document and place; ``gone`` if the same block has an earlier one."""
    def locate(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            texts, places = batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()
            for words in word_slices(batch.column(1)):
                part = slice(words.first, words.last)
                marked = np.zeros(len(words.row) + 1, dtype=np.int64)
                before = np.cumsum(words.counts) - words.counts
                for first, n, found in zip(before, words.counts, phrase_places(texts[part], places[part])):
                    # a run holds the phrase if it starts up to window - PHRASE words before it
                    start = first + np.maximum(found - (window - PHRASE), 0)
                    end = first + np.minimum(found, n - window) + 1
                    np.add.at(marked, start[start < end], 1)
                    np.add.at(marked, end[start < end], -1)
                at = np.flatnonzero(np.cumsum(marked[:-1]))
                run = window_hashes(words.hashes(), window)[at]
                doc, place = ids[words.row[at] + words.first], at - before[words.row[at]]
                order = np.lexsort((place, doc, run))
                run, doc, place = run[order], doc[order], place[order]
                new = np.append(True, run[1:] != run[:-1])[:len(run)]
                lead = np.maximum.accumulate(np.where(new, np.arange(len(run)), 0))
                gone = (doc != doc[lead]) | (place != place[lead])
                run[gone] = mix(run[gone] + place[gone].astype(np.uint64) + mix(doc[gone].view(np.uint64)))  # spread over all tasks
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run.view(np.int64)), pa.array(doc), pa.array(place.astype(np.int32)), pa.array(gone)],
                    ["run", "doc", "place", "gone"])

    return docs.mapInArrow(locate, "run long, doc long, place int, gone boolean")


def drop_repeated_passages(docs: DataFrame, window: int = 20, counts: bool = False) -> DataFrame:
    """``docs`` with ``text`` cut down to words that no earlier passage covers, one space between them.

    A word goes if it lies in a run of ``window`` words that also starts earlier:
    in a smaller ``doc_id`` or before it in the same document. All runs are
    judged on the input. ``counts`` adds ``n_words`` and ``n_removed``, replacing
    columns of those names.

    A null id counts as the smallest. Rows that share an id are one document to
    this rule: equal texts among them stay whole. A null text stays null.
    """
    if counts:
        docs = docs.drop("n_words", "n_removed")
    schema = docs.select("*", *[F.lit(0).cast("long").alias(c) for c in ("n_words", "n_removed") if counts]).schema
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    texts = docs.select("doc_id", "text")
    # a copy of a whole earlier text needs no search: all its runs start there
    digests = texts.select("doc_id", F.md5("text").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = digests.join(firsts, "digest").where("doc_id > first").select("doc_id")

    phrases = _phrases(texts, window)
    recurring = phrases.groupBy("phrase").agg(F.sum("times").alias("n")).where("n > 1").select("phrase")
    places = (phrases.select("phrase", F.col("doc").alias("doc_id"), "place").join(recurring, "phrase")
                     .groupBy("doc_id").agg(F.collect_set("place").alias("places")).join(copies, "doc_id", "left_anti"))
    runs = _recurring_runs(texts.join(places, "doc_id").select("doc_id", "text", "places"), window)
    order = Window.partitionBy("run", "gone").orderBy("doc", "place")
    later = runs.withColumn("nth", F.rank().over(order)).where("gone or nth > 1").select("doc", "place")
    name = free_name(docs, "repeated")
    repeated = later.unionByName(copies.select(F.col("doc_id").alias("doc"), F.lit(WHOLE).alias("place"))).groupBy(
        F.col("doc").alias("repeated_doc")).agg(F.collect_set("place").alias(name))
    joined = docs.join(repeated, docs["doc_id"] == repeated["repeated_doc"], "left").select(
        *[F.nullif("doc_id", F.lit(NO_ID)).alias(c) if c == "doc_id" else docs[c] for c in docs.columns], name)

    names = list(docs.columns)
    text_at, n_columns = names.index("text"), len(names)

    def cut(batches):
        for batch in batches:
            kept, totals, removed = [], [], []
            for text, starts in zip(batch.column(text_at).cast(pa.binary()).to_pylist(), batch.column(n_columns)):
                words = (text or b"").split()
                totals.append(len(words))
                if starts.is_valid:
                    cover = np.zeros(len(words) + 1, dtype=np.int64)
                    starts = starts.values.to_numpy()
                    if (starts == WHOLE).any():
                        starts = np.arange(max(len(words) - window + 1, 0))
                    starts = starts[starts <= len(words) - window]
                    cover[starts] += 1
                    cover[starts + window] -= 1
                    words = [w for w, c in zip(words, np.cumsum(cover).tolist()) if not c]
                removed.append(totals[-1] - len(words))
                kept.append(None if text is None else b" ".join(words))
            columns = batch.columns[:n_columns]
            columns[text_at] = pa.array(kept, pa.binary()).cast(batch.column(text_at).type)
            if counts:
                columns += [pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names + ["n_words", "n_removed"] * counts)

    return joined.mapInArrow(cut, schema)
