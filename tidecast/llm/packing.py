"""Concatenate all documents' token ids and cut them into fixed windows.

The first pass writes each document's ids with its partition and the ids before
it there. The partitions' totals are summed up to global offsets, one row per
partition. The second pass cuts documents at multiples of the window and
returns a boundary record for each piece.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.storage import stored
from tidecast.llm.tokens import word_tokenizer

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def token_table(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids, ``end_id`` last, as little-endian bytes of two or four (``width``) each.

    ``position`` counts the ids before the document in all of the table: rows
    keep the order in which the partitions hold them.
    """
    def encode(batches):
        part, total = TaskContext.get().partitionId(), 0
        coder = word_tokenizer(tokenizer)
        width = coder.dtype.itemsize
        end = np.array(end_id, dtype=coder.dtype).tobytes()
        for batch in batches:
            ids, before = [], []
            for row in coder.encode(batch.column(1)):
                ids.append(row + end)
                before.append(total)
                total += len(ids[-1]) // width
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64()),
                 pa.array([width] * len(ids), pa.int32()), pa.array(ids, pa.binary())],
                ["doc_id", "part", "before", "width", "ids"])

    tokens = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, part int, before long, width int, ids binary"), "tokens", level=5)
    totals = tokens.groupBy("part").agg(F.max(F.col("before") + F.length("ids") / F.col("width")).cast("long").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shift"))
    return tokens.join(F.broadcast(offsets), "part").select(  # a row for each partition
        "doc_id", (F.col("before") + F.col("shift")).alias("position"), "width", "ids")


def cuts(position: int, size: int, window: int) -> list[int]:
    """Where a document of ``size`` ids is cut if so many ids come before it, both ends included."""
    return [0, *range(window - position % window, size, window), size]


def cut_pieces(tokens: DataFrame, window: int) -> DataFrame:
    """One row per document and window it reaches into."""
    def cut(batches):
        for batch in batches:
            rows = []
            for doc, position, width, data in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(data, dtype=f"<u{width}")
                ends = cuts(position, len(ids), window)
                for start, end in zip(ends, ends[1:]):
                    piece = ids[start:end]
                    rows.append((doc, start, end - start, zlib.crc32(piece.astype("<u4").tobytes()), len(ids),
                                 (position + start) // window, (position + start) % window))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 7)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return tokens.select("doc_id", "position", "width", "ids").mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Boundary records of all documents packed into sequences of ``window`` ids.

    ``tokenizer`` is a file of a tokenizer that drops white space. Every
    document ends with ``end_id``, so an empty or null text is one id. All
    sequences but the last are full. Rows are documents, whether or not their
    ids repeat or are null; an empty table gives no pieces. Other columns are
    not read.
    """
    return cut_pieces(token_table(docs, tokenizer, end_id), window)
