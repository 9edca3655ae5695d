"""Drop lines that recur across documents, keeping them in one document.

Keys of long lines are counted with a combining aggregation. Those found in
enough documents are indexed in shards: a minimal perfect hash gives each key a
slot in arrays of fingerprints, document counts and last documents. Documents
probe the arrays with their line keys, in blocks spread over copies of each
shard, so a line that a third of all documents hold does not gather in one
task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.minimal_hash import MinimalHash
from tidecast.llm.storage import free_name

SPACES = b" \t\n\x0b\x0c\r"
COPIES = 8  # of each index shard
NO_ID = -(1 << 63)  # stands for a null document id


def line_key(line: bytes, min_chars: int) -> tuple[int, int] | None:
    """Two signed 64-bit hashes of the line, stripped and lower-cased in ASCII; None for a short line."""
    key = line.strip(SPACES).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    digest = xxhash.xxh3_128_intdigest(key)
    return (digest >> 64) - (1 << 63), (digest & ((1 << 64) - 1)) - (1 << 63)


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct long line."""
    def keys(batches):
        for batch in batches:
            ids, places, slots, prints = batch.column(0), [], [], []
            for i, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                for slot, fingerprint in {line_key(x, min_chars) for x in (text or b"").split(b"\n")} - {None}:
                    places.append(i)
                    slots.append(slot)
                    prints.append(fingerprint)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(places, pa.int64())), pa.array(slots, pa.int64()), pa.array(prints, pa.int64())],
                ["doc_id", "slot_key", "fingerprint"])

    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)), "text").mapInArrow(keys, "doc_id long, slot_key long, fingerprint long")


def line_index(keys: DataFrame, min_docs: int, shards: int) -> DataFrame:
    """Index shards of the keys found in at least ``min_docs`` documents."""
    counts = (keys.groupBy("slot_key", "fingerprint")
                  .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
                  .where(F.col("n_docs") >= min_docs)
                  .withColumn("shard", F.pmod("slot_key", F.lit(shards)).cast("int")))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        # two keys that share the first hash go to different generations of the shard
        generation = rows.groupby("slot_key").cumcount()
        out = []
        for _, part in rows.groupby(generation):
            keys = part["slot_key"].to_numpy().view(np.uint64)
            index = MinimalHash.build(keys)
            order = np.empty(len(keys), dtype=np.int64)
            order[index.slots(keys)] = np.arange(len(keys))
            out.append((rows["shard"].iloc[0], index.sizes.tobytes(), index.bits.tobytes(),
                        part["fingerprint"].to_numpy()[order].tobytes(), part["n_docs"].to_numpy()[order].tobytes(),
                        part["last_doc"].to_numpy()[order].tobytes()))
        return pd.DataFrame(out, columns=["shard", "sizes", "bits", "fingerprints", "n_docs", "last_docs"])

    return counts.groupBy("shard").applyInPandas(
        build, "shard int, sizes binary, bits binary, fingerprints binary, n_docs binary, last_docs binary")


def _probe(probes: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """Probes whose line recurs and whose document is not the last that holds it."""
    found = np.zeros(len(probes), dtype=bool)
    keys = probes["slot_key"].to_numpy().view(np.uint64)
    for part in index.itertuples():
        slots = MinimalHash(np.frombuffer(part.sizes, np.int64), np.frombuffer(part.bits, np.uint64)).slots(keys)
        same = (slots >= 0) & (np.frombuffer(part.fingerprints, np.int64)[slots] == probes["fingerprint"].to_numpy())
        found |= same & (np.frombuffer(part.last_docs, np.int64)[slots] != probes["doc_id"].to_numpy())
    return probes.loc[found, ["doc_id", "fingerprint"]]


def drop_recurring_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                         counts: bool = False) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``.

    A line's key is the line without white space at its ends, A-Z lower-cased.
    Keys of at least ``min_chars`` characters found in at least ``min_docs``
    documents lose their lines in all documents but the one of the largest
    ``doc_id``. ``counts`` adds ``n_lines`` and ``n_dropped``, replacing
    columns of those names.

    Each row counts as one document, also where ``doc_id`` repeats; rows that
    share the largest id all keep the line. A null id counts as the smallest. A
    null text is one empty line and stays null. All other columns pass through.
    """
    spark = docs.sparkSession
    if counts:
        docs = docs.drop("n_lines", "n_dropped")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _line_keys(docs, min_chars)
    index = line_index(keys, min_docs, shards).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    probes = (keys.withColumn("shard", F.pmod("slot_key", F.lit(shards)).cast("int"))
                  .withColumn("copy", F.pmod(F.xxhash64("doc_id"), F.lit(COPIES)).cast("int")))
    hits = (probes.groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy"))
                  .applyInPandas(_probe, "doc_id long, fingerprint long"))
    name = free_name(docs, "recurring")
    recurring = hits.groupBy(F.col("doc_id").alias("hit_doc")).agg(F.collect_set("fingerprint").alias(name))
    joined = docs.join(recurring, F.coalesce(docs["doc_id"], F.lit(NO_ID)) == recurring["hit_doc"], "left").select(
        *[docs[c] for c in docs.columns], name)

    columns_out = list(docs.columns)
    text_at, n_columns = columns_out.index("text"), len(columns_out)

    def clean(batches):
        for batch in batches:
            texts, totals, dropped = batch.column(text_at), [], []
            kept_texts = texts.cast(pa.binary()).to_pylist()
            for i, drop in enumerate(batch.column(n_columns).to_pylist()):
                lines = (kept_texts[i] or b"").split(b"\n")
                totals.append(len(lines))
                if drop:
                    drop = set(drop)
                    kept = [x for x in lines if not ((key := line_key(x, min_chars)) and key[1] in drop)]
                    kept_texts[i] = b"\n".join(kept)
                    lines = kept
                dropped.append(totals[-1] - len(lines))
            columns = batch.columns[:n_columns]
            columns[text_at] = pa.array(kept_texts, pa.binary()).cast(texts.type)
            names = list(columns_out)
            if counts:
                columns += [pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())]
                names += ["n_lines", "n_dropped"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = docs.select("*", *[F.lit(0).cast("long").alias(c) for c in ("n_lines", "n_dropped") if counts]).schema
    return joined.mapInArrow(clean, schema)
