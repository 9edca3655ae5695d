"""Near-duplicate texts by weighted MinHash over word shingles.

A text is a bag of shingles with counts. Each shingle drives Poisson processes
over the intervals [0, 1), [1, 2), [2, 4), ... of its count; a point in an
interval that the count covers only in part is kept if it lies below the count.
The smallest point in each register is the signature. Two registers agree with
the probability of the bags' weighted Jaccard similarity. Bands of registers
bring similar texts into one bucket, and exact bags confirm each link.

Exact copies are folded into one text first. Then the texts of a bucket are
compared with its two centres, so a large group of copies costs as many rows as
it has members. Buckets in which more than one class is left are compared in
full, but for pairs that a class already joins, in cells of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.components import connected_components
from tidecast.llm.storage import free_name, stored
from tidecast.llm.words import Words, mix, window_hashes, word_slices

CENTRES = 2  # texts of a bucket with which all of it is compared at first
CELL_BYTES = 4 << 20  # shingles of the texts that one task compares with each other
BANDS, BAND_SIZE = 26, 5  # two texts of similarity 0.8 miss each other once in 30,000 times


def shingle_bags(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, 48-bit shingle hash and count of every distinct shingle, ordered by row and hash.

    A text of fewer than ``size`` words is one shingle; a text without words has none.
    """
    hashes = words.hashes()
    rows, shingles = [], []
    for run in range(1, size + 1):
        found = window_hashes(hashes, run)
        row = words.row[:len(found)]
        whole = (row == words.row[run - 1:]) & ((words.counts[row] == run) | (run == size))
        rows.append(row[whole])
        shingles.append(found[whole])
    # rows of one slice fit into 16 bits: an Arrow batch has at most 10,000
    keys = (np.concatenate(rows).astype(np.uint64) << np.uint64(48)) | (np.concatenate(shingles) >> np.uint64(16))
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts


def bag_signatures(rows: np.ndarray, shingles: np.ndarray, counts: np.ndarray, n_rows: int, registers: int) -> np.ndarray:
    """The smallest point of each row's processes in each register; infinite for rows without shingles."""
    lowest = np.full(n_rows * registers, np.inf)
    low = 0
    processes = []
    while (some := counts > low).any():
        width = max(low, 1)
        processes.append((rows[some], mix(shingles[some] + (np.uint64(low) << np.uint64(50))), counts[some],
                          np.full(int(some.sum()), low), np.full(int(some.sum()), width)))
        low += width
    if not processes:
        return lowest.reshape(n_rows, registers)
    row, key, count, low, width = (np.concatenate(c) for c in zip(*processes))
    time, done, block = np.zeros(len(row)), 0, 1
    while len(row):
        draw = mix(key[:, None] + np.arange(done, done + block, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
        gaps = -np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / (registers * width)[:, None]
        points = np.cumsum(gaps, axis=1) + time[:, None]
        draw = mix(draw)
        at = row[:, None] * registers + (draw % np.uint64(registers)).astype(np.int64)
        level = low[:, None] + (draw >> np.uint64(32)) / 2.0**32 * width[:, None]
        valid = level < count[:, None]
        np.minimum.at(lowest, at[valid], points[valid])
        time, done = points[:, -1], done + block
        block = min(2 * block, 64)
        going = time < lowest.reshape(n_rows, registers).max(axis=1)[row]
        row, key, count, low, width, time = (c[going] for c in (row, key, count, low, width, time))
    return lowest.reshape(n_rows, registers)


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """Digest of each text and the hashes of its signature's bands; none for a text without words."""
    def sign(batches):
        for batch in batches:
            digests = [xxhash.xxh3_128_digest(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()]
            bands = []
            for words in word_slices(batch.column(1)):
                n = words.last - words.first
                points = bag_signatures(*shingle_bags(words, size), n, BANDS * BAND_SIZE).view(np.uint64)
                hashes = mix(points).reshape(n, BANDS, BAND_SIZE)
                joined = hashes[:, :, 0]
                for i in range(1, BAND_SIZE):
                    joined = mix(joined * np.uint64(0x2545F4914F6CDD1D) + hashes[:, :, i])
                bands += [b if c else [] for b, c in zip(joined.view(np.int64).tolist(), words.counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, digest binary, bands array<long>")


def _bags(docs: DataFrame, size: int) -> DataFrame:
    """Each text's shingle hashes and counts as bytes, and its number of bytes with repeats."""
    def pack(batches):
        for batch in batches:
            bags, counts, sizes = [], [], []
            for words in word_slices(batch.column(1)):
                rows, shingles, n = shingle_bags(words, size)
                cuts = np.searchsorted(rows, np.arange(1, words.last - words.first))
                bags += [x.tobytes() for x in np.split(shingles, cuts)]
                counts += [x.astype(np.int32).tobytes() for x in np.split(n, cuts)]
                sizes.append(8 * np.bincount(rows, n, words.last - words.first).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(bags, pa.binary()), pa.array(counts, pa.binary()),
                 pa.array(np.concatenate(sizes) if sizes else [], pa.int64())], ["id", "bag", "counts", "bytes"])

    return docs.select("doc_id", "text").mapInArrow(pack, "id long, bag binary, counts binary, bytes long")


def weighted_jaccard(a: np.ndarray, a_counts: np.ndarray, b: np.ndarray, b_counts: np.ndarray) -> float:
    """Overlap of two bags: the sum of smaller counts over the sum of larger ones."""
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = int(np.minimum(a_counts[at_a], b_counts[at_b]).sum())
    return shared / max(int(a_counts.sum()) + int(b_counts.sum()) - shared, 1)


def _verified(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose bags overlap enough."""
    def overlap(batches):
        for batch in batches:
            rows = batch.to_pydict()
            bag = lambda side, i: (np.frombuffer(rows[f"{side}_bag"][i], np.uint64),
                                   np.frombuffer(rows[f"{side}_counts"][i], np.int32))
            keep = [weighted_jaccard(*bag("a", i), *bag("b", i)) >= similarity for i in range(batch.num_rows)]
            yield batch.select(["rep", "centre"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name, key: bags.select(F.col("id").alias(key), F.col("bag").alias(f"{name}_bag"),
                                         F.col("counts").alias(f"{name}_counts"))
    return (pairs.join(side("a", "rep"), "rep").join(side("b", "centre"), "centre")
                 .mapInArrow(overlap, "rep long, centre long"))


def _centre_pairs(members: DataFrame) -> DataFrame:
    """Pairs of a bucket's members and its centres.

    Centres are the texts with most company in all their buckets: among copies
    of one text that were edited apart, the text they stem from comes first.
    """
    order = Window.partitionBy("band", "hash").orderBy(F.desc("company"), "rep")
    centres = members.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= CENTRES)
    pairs = members.select("band", "hash", F.col("rep").alias("other")).join(
        centres.select("band", "hash", F.col("rep").alias("centre")), ["band", "hash"]).where("other != centre")
    return pairs.select(F.least("other", "centre").alias("rep"), F.greatest("other", "centre").alias("centre")).distinct()


def joining_pairs(bags: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, blocks: np.ndarray,
                  similarity: float) -> list[tuple[int, int]]:
    """Pairs of similar bags that join all classes which such pairs connect.

    A bag is its shingles and their counts. If there are two blocks, only pairs
    across them count.
    """
    sizes = np.array([int(n.sum()) for _, n in bags])
    owner = np.repeat(np.arange(len(bags)), sizes)
    shingles = np.concatenate([np.repeat(x, n) for x, n in bags])
    # the second occurrence of a shingle is an item of its own, and so on: shared items then add up to the smaller counts
    nth = np.concatenate([np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) for _, n in bags])
    _, item = np.unique(mix(shingles ^ mix(nth)), return_inverse=True)
    order = np.argsort(item, kind="stable")
    holders, per_item = owner[order], np.bincount(item)
    first = np.cumsum(per_item) - per_item
    begins = np.cumsum(sizes) - sizes

    _, label = np.unique(classes, return_inverse=True)
    across, found = blocks.min() != blocks.max(), []
    for x in np.flatnonzero(blocks == blocks.min()):
        open_to = (label != label[x]) & ((blocks != blocks[x]) if across else True)
        if not open_to.any():
            continue
        items = item[begins[x]:begins[x] + sizes[x]]
        n = per_item[items]
        at = np.repeat(first[items] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        shared = np.bincount(holders[at], minlength=len(bags))
        for y in np.flatnonzero(open_to & (shared >= similarity * (sizes + sizes[x] - shared)) & (shared > 0)):
            if label[y] != label[x]:
                found.append((int(x), int(y)))
                label[label == label[y]] = label[x]
    return found


def _links_between_classes(members: DataFrame, classes: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Links between texts of one bucket that ``classes`` keeps apart.

    The largest class of a bucket needs no comparison within itself. A bucket
    whose shingles exceed a cell is dealt into blocks, and each pair of blocks
    is a cell. Buckets of the same members are compared once.
    """
    rows = (members.join(classes.withColumnRenamed("node", "rep"), "rep", "left")
                   .join(bags.select(F.col("id").alias("rep"), "bytes"), "rep")
                   .select("band", "hash", "rep", "bytes", F.coalesce("component", "rep").alias("class")))
    rows = stored(rows, "bucket-classes")
    parts = rows.groupBy("band", "hash", "class").agg(
        F.sum("bytes").alias("bytes"), F.bit_xor(F.xxhash64("rep")).alias("a"), F.bit_xor(F.xxhash64("rep", "rep")).alias("b"))
    cells = lambda size: F.ceil(size / CELL_BYTES)
    mixed = (parts.groupBy("band", "hash").agg(
                      F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("all"), F.max(F.struct("bytes", "class")).alias("main"),
                      F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
                  .where("n > 1").groupBy("a", "b").agg(F.min(F.struct("band", "hash", "all", "main")).alias("m")).select("m.*"))
    split = F.col("all") > CELL_BYTES
    mixed = mixed.select(
        "band", "hash", F.when(split, F.col("main.class")).alias("main"),
        F.when(split, F.greatest(cells(F.col("all") - F.col("main.bytes")), F.lit(1))).otherwise(1).alias("rest_blocks"),
        F.when(split, cells(F.col("main.bytes"))).otherwise(0).alias("main_blocks"))

    in_main = F.col("class").eqNullSafe(F.col("main"))
    spread = lambda n: F.pmod(F.xxhash64("rep"), F.greatest(n, F.lit(1)))
    dealt = (rows.join(mixed, ["band", "hash"])
                 .withColumn("block", F.when(in_main, F.col("rest_blocks") + spread(F.col("main_blocks"))).otherwise(spread(F.col("rest_blocks"))))
                 .withColumn("other", F.explode(F.sequence(
                     F.lit(0).cast("long"), F.when(in_main, F.col("rest_blocks")).otherwise(F.col("rest_blocks") + F.col("main_blocks")) - 1)))
                 .select("band", "hash", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         "block", "rep", "class"))

    def compare(table: pa.Table) -> pa.Table:
        ids, sides = table["rep"].to_numpy(), table["block"].to_numpy()
        found = []
        if table["low"][0] == table["high"][0] or sides.min() != sides.max():
            both = zip(table["bag"].to_pylist(), table["counts"].to_pylist())
            found = joining_pairs([(np.frombuffer(b, np.uint64), np.frombuffer(n, np.int32)) for b, n in both],
                                  table["class"].to_numpy(), sides, similarity)
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"rep": ids[pairs[:, 0]], "centre": ids[pairs[:, 1]]})

    return (dealt.join(bags.select(F.col("id").alias("rep"), "bag", "counts"), "rep")
                 .groupBy("band", "hash", "low", "high").applyInArrow(compare, "rep long, centre long"))


def near_duplicate_classes(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id``: the smallest id among the texts it is linked to, itself included.

    Texts are linked if their bags of ``shingle``-word runs have a weighted
    Jaccard similarity of at least ``similarity``; classes are chains of links.
    Two texts that share a bucket are compared unless other links join them already.

    A text of fewer words than a shingle is one shingle. Texts without words,
    null ones included, are copies of each other only if equal. Rows of the same
    id are one document. Rows with a null id are left out.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    signed = stored(_signed(docs, shingle), "signatures")
    # written first, so that Spark can split the join of a large group of copies
    copies = stored(signed.groupBy("digest").agg(F.min("doc_id").alias("rep")), "copies")
    members = signed.select("doc_id", "digest").join(copies, "digest").select("doc_id", "rep")
    reps = signed.join(copies, "digest").where(F.col("doc_id") == F.col("rep")).select("rep", "bands").dropDuplicates(["rep"])

    buckets = reps.select("rep", F.posexplode("bands").alias("band", "hash"))
    sizes = buckets.groupBy("band", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(buckets.join(sizes, ["band", "hash"]), "buckets")
    company = shared.groupBy("rep").agg(F.sum("n").alias("company"))
    texts = shared.select(F.col("rep").alias("doc_id")).distinct()
    bags = stored(_bags(docs.join(texts, "doc_id", "left_semi").dropDuplicates(["doc_id"]), shingle), "bags")

    links = stored(_verified(_centre_pairs(shared.join(company, "rep")), bags, similarity), "links")
    # a bucket with one text besides its centres is compared in full already
    more = _links_between_classes(shared.where(F.col("n") > CENTRES + 1).drop("n"), connected_components(links), bags, similarity)
    classes = connected_components(links.unionByName(stored(more, "links")))
    return members.join(classes.withColumnRenamed("node", "rep"), "rep", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "rep")).alias("class_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that resemble one of a smaller id; rows with a null id stay."""
    name = free_name(docs, "copy_id")
    copies = near_duplicate_classes(docs).where("doc_id > class_id").select(F.col("doc_id").alias(name))
    return docs.join(copies, docs["doc_id"] == copies[name], "left_anti")
