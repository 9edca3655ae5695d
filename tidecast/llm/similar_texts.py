"""Exact join of texts by the Jaccard similarity of their word shingles, as a grouped prefix join.

All shingles have one order, common ones last. Two sets of enough overlap share a
shingle among the first few of each, so only these prefixes are joined. Texts of
equal prefix and size form a group, and pairs of groups are filtered by their
sizes and by where their prefixes meet. Only then are groups expanded and whole
sets compared.

A large family of near copies would still give a pair for every two members. So
each group is first compared with one centre for each of its prefix shingles, and
afterwards only pairs are formed whose texts no chain of links joins yet. Exact
copies count as one text throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.components import connected_components
from tidecast.llm.storage import stored
from tidecast.llm.words import Words, window_hashes, word_slices

COMMON = 1 << 20  # common shingles that every task knows; which ones they are decides the speed, not the result
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct runs of ``size`` words; a shorter text is one run."""
    hashes = words._replace(data=_LOWER[words.data]).hashes()
    runs = window_hashes(hashes, size)
    first = np.cumsum(words.counts) - words.counts
    for at, n in zip(first.tolist(), words.counts.tolist()):
        found = np.sort(runs[at:at + n - size + 1] if n >= size else window_hashes(hashes[at:at + n], n) if n else hashes[:0])
        yield found[np.append(True, found[1:] != found[:-1])] if n else found


def _common_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and the binary logarithm of how many texts hold each.

    A batch of documents reports what it holds at least twice.
    """
    def count(batches):
        for batch in batches:
            sets = {}  # copies count once
            for words in word_slices(batch.column(0)):
                sets.update((xxhash.xxh3_64_intdigest(s.tobytes()), s) for s in shingle_sets(words, size))
            shingles, n = np.unique(np.concatenate([*sets.values(), np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles[n > 1].view(np.int64)), pa.array(n[n > 1], pa.int64())], ["shingle", "n"])

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = stored(counts.select("shingle", F.floor(F.log2("n")).cast("int").alias("level")).where("level > 1"), "common-shingles")
    levels = dict(counts.groupBy("level").count().collect())
    least = min((x for x in levels if sum(n for y, n in levels.items() if y >= x) <= COMMON), default=64)
    table = counts.where(F.col("level") >= least).toArrow()
    shingles = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], table["level"].to_numpy()[order].astype(np.uint64)


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's set size, digest, group and prefix."""
    common, levels = _common_shingles(docs, size)

    def order(shingles: np.ndarray) -> np.ndarray:
        if not len(common):
            return shingles >> np.uint64(6)
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        return np.where(common[at] == shingles, levels[at], np.uint64(0)) << np.uint64(58) | shingles >> np.uint64(6)

    def cut(batches):
        for batch in batches:
            sizes, digests, groups, prefixes = [], [], [], []
            for words in word_slices(batch.column(1)):
                sets = list(shingle_sets(words, size))
                places = order(np.concatenate(sets))
                ends = np.cumsum([len(s) for s in sets]).tolist()
                for shingles, end in zip(sets, ends):
                    n = len(shingles)
                    prefix = np.sort(places[end - n:end])[:n - -(-percent * n // 100) + 1 if n else 0]
                    sizes.append(n)
                    digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    groups.append(xxhash.xxh3_64_intdigest(prefix.tobytes(), seed=n))
                    prefixes.append(prefix.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(np.array(groups, np.uint64).view(np.int64)), pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "size", "digest", "grp", "prefix"])

    return docs.mapInArrow(cut, "doc_id long, size long, digest binary, grp long, prefix array<long>")


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a`` and ``b`` of documents whose whole sets overlap enough."""
    def collect(batches):
        for batch in batches:
            sets = [s.tobytes() for words in word_slices(batch.column(1)) for s in shingle_sets(words, size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    def compare(batches):
        for batch in batches:
            sets = [[np.frombuffer(s, np.uint64) for s in batch.column(c).to_pylist()] for c in ("x", "y")]
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)], dtype=np.int64)
            either = np.array([len(x) + len(y) for x, y in zip(*sets)], dtype=np.int64) - shared
            yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= percent * either))

    pairs = stored(pairs.distinct(), "candidate-pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-texts")
    sets = stored(docs.join(wanted, "doc_id", "left_semi").mapInArrow(collect, "id long, shingles binary"), "shingle-sets")
    side = lambda key, name: sets.select(F.col("id").alias(key), F.col("shingles").alias(name))
    return stored(pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").mapInArrow(compare, "a long, b long"), "links")


def similar_text_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Documents are linked if the sets of their ``size``-word runs, A to Z in lower
    case, share at least ``percent`` in a hundred of the runs that either has.
    ``component_id`` is the smallest id that a chain of links reaches, the
    document's own included. A text with fewer words is one run. Documents
    without words, null texts included, have no shingles and no links. Rows of one
    id are one document that holds all their texts; each is returned. Rows without
    an id are left out.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    rows = stored(_prefixes(docs, size, percent), "prefixes")
    filled = rows.where("size > 0")
    texts = stored(filled.groupBy("digest").agg(*[F.min(F.struct("doc_id", "grp", "size")).alias("t")]).select(
        "digest", F.col("t.doc_id").alias("text"), "t.grp", "t.size"), "texts")
    named = stored(rows.join(texts.select("digest", "text"), "digest", "left").select(
        "doc_id", "size", F.coalesce("text", "doc_id").alias("text")), "documents")

    # where the prefixes of different texts meet
    copies = stored(named.where("doc_id != text").select("doc_id").distinct(), "copies")
    places = filled.join(copies, "doc_id", "left_anti").select("grp", "size", F.posexplode("prefix").alias("place", "shingle"))
    shared = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = stored(places.join(shared, "shingle").groupBy("shingle", "grp", "size", "place").agg(F.first("n").alias("n")), "meetings")

    overlap = lambda a, b: F.ceil(F.lit(percent) * (a + b) / F.lit(100 + percent))
    def may_link(a: str, b: str) -> Column:
        n, m = F.col(f"{a}.size"), F.col(f"{b}.size")
        left = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))
        return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (left >= overlap(n, m))

    # first every group with the group that has most company at each shingle, and a group's texts with one of them
    company = met.groupBy("grp").agg(F.sum("n").alias("company"))
    centres = met.join(company, "grp").groupBy("shingle").agg(F.max(F.struct("company", "grp", "size", "place")).alias("c"))
    stars = met.alias("m").join(centres, "shingle").where("m.grp != c.grp").where(may_link("m", "c")).select(
        "m.grp", F.col("c.grp").alias("centre")).distinct()
    first = texts.groupBy("grp").agg(F.min("text").alias("centre_text"))
    several = first.select("grp", F.col("grp").alias("centre"))
    pairs = (stars.unionByName(several).join(texts.select("grp", "text"), "grp")
                  .join(first.withColumnRenamed("grp", "centre"), "centre").where("text != centre_text")
                  .select(F.least("text", "centre_text").alias("a"), F.greatest("text", "centre_text").alias("b")))
    again = named.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = named.join(again, "doc_id").where("doc_id != text").select(F.col("doc_id").alias("a"), F.col("text").alias("b"))
    links = _linked(pairs, docs, size, percent).unionByName(own)

    # then all pairs that these links leave apart
    component = connected_components(links).select(F.col("node").alias("text"), "component")
    members = stored(texts.select("text", "grp").join(component, "text", "left").select(
        "text", "grp", F.coalesce("component", "text").alias("component")), "components")
    spans = members.groupBy("grp").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_ = met.drop("n").join(spans, "grp")
    mixed = open_.groupBy("shingle").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l < h").select("shingle")
    open_ = stored(open_.join(mixed, "shingle"), "open-meetings")
    apart = (F.col("x.grp") <= F.col("y.grp")) & (F.least("x.low", "y.low") < F.greatest("x.high", "y.high"))
    groups = open_.alias("x").join(open_.alias("y"), "shingle").where(apart & may_link("x", "y")).select(
        F.col("x.grp").alias("grp"), F.col("y.grp").alias("other")).distinct()
    side = lambda grp, text, c: members.select(F.col("grp").alias(grp), F.col("text").alias(text), F.col("component").alias(c))
    pairs = groups.join(side("grp", "t", "p"), "grp").join(side("other", "u", "q"), "other").where("p != q").select(
        F.least("t", "u").alias("a"), F.greatest("t", "u").alias("b"))
    final = connected_components(links.unionByName(_linked(pairs, docs, size, percent)))
    return named.join(final.withColumnRenamed("node", "text"), "text", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "text").alias("component_id"))
