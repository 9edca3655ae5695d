"""Corpus preparation for the sentiment classifier: splits, vocabulary, token ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.text import pad_sequence, tokenize
from tidecast.operators.ordering import global_position

# The vocabulary keeps ids 1 to NUM_WORDS - 1, as a tokenizer limited to
# NUM_WORDS words does.
NUM_WORDS = 10000
SEQUENCE_LENGTH = 200
# share of the labelled training articles held out as test rows
TEST_FRACTION = 0.1


def chronological_split(df: DataFrame, fraction: float = 0.4, order: tuple[str, ...] = ("date", "news_url"),
                        part: str = "part") -> DataFrame:
    """Positions in (date, link) order; the first floor(fraction * n) rows are 'train'."""
    total = df.count()
    positioned = global_position(df, list(order), out="position", total=total)
    cut = F.floor(total * F.lit(fraction))
    return positioned.withColumn(part, F.when(F.col("position") <= cut, "train").otherwise("predict"))


def fit_vocabulary(docs: DataFrame, text: str = "clean_text", position: str = "position",
                   num_words: int = NUM_WORDS) -> DataFrame:
    """Word ids from 1 by falling count, ties by first occurrence; ids below ``num_words``.

    Counting and first occurrence are one grouped aggregation, combined map
    side. Only the top ``num_words - 1`` words are ranked, a bounded top-k.
    """
    tokens = docs.select(F.col(position).alias("_doc"),
                         F.posexplode(tokenize(text)).alias("_pos", "word"))
    stats = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"),
                                       F.min(F.struct("_doc", "_pos")).alias("_first"))
    top = stats.orderBy(F.col("n").desc(), F.col("_first")).limit(num_words - 1)
    ranked = top.withColumn("word_id", F.row_number().over(
        Window.orderBy(F.col("n").desc(), F.col("_first"))).cast("int"))
    return ranked.select("word", "word_id", "n")


def encode_tokens(docs: DataFrame, vocabulary: DataFrame, text: str = "clean_text", maxlen: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``n_known`` and ``tokens``: known word ids in order, last ``maxlen`` kept or zero-padded.

    The vocabulary, at most NUM_WORDS - 1 words, goes to every task, which
    looks up whole batches of words: nothing is shuffled. Documents without
    known words get an empty id list before padding.
    """
    rows = vocabulary.select("word", "word_id").collect()
    words, word_ids = pa.array([r.word for r in rows], pa.string()), pa.array([r.word_id for r in rows], pa.int32())

    @F.arrow_udf("array<int>")
    def known_ids(texts: pa.Array) -> pa.Array:
        found = pc.index_in(texts.flatten(), value_set=words)
        row = pc.list_parent_indices(texts).filter(found.is_valid()).to_numpy()
        ends = np.cumsum(np.bincount(row, minlength=len(texts))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), word_ids.take(found.drop_null()))

    return (docs.withColumn("_ids", known_ids(tokenize(text)))
                .withColumn("n_known", F.size("_ids").cast("int"))
                .withColumn("tokens", pad_sequence("_ids", maxlen))
                .drop("_ids"))


def shuffled_split(df: DataFrame, key: str = "news_url", test: float = TEST_FRACTION, seed: int = 1,
                   role: str = "role") -> DataFrame:
    """Exactly ceil(test * n) rows are 'test', chosen by a seeded hash order of ``key``.

    The order depends only on the key and the seed, so every run and any
    partitioning choose the same rows.
    """
    total = df.count()
    shuffled = global_position(df, [F.xxhash64(F.lit(seed), F.col(key)), F.col(key)], out="_shuffle",
                               total=total)
    return shuffled.withColumn(role, F.when(F.col("_shuffle") <= F.ceil(total * F.lit(test)), "test")
                               .otherwise("fit")).drop("_shuffle")
