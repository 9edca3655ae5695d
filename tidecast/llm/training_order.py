"""Write packed sequences to disk in a random but reproducible training order.

A Feistel network keyed by the seed permutes the sequence numbers; numbers that
leave the range walk on through the network until they fall into it. So every
sequence knows its slot without a shuffle list. A shard file holds a range of
slots as rows of one fixed length: slot s of the order starts at a known byte,
and training reads files from end to end and resumes anywhere.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.packing import cuts, token_table
from tidecast.llm.words import mix

ROUNDS = 6
SLOTS = "slot long, shard long, byte_offset long, sequence_id long, n_tokens long, ids_crc32 long, doc_ids array<long>"


def permuted(numbers: np.ndarray, size: int, seed: int) -> np.ndarray:
    """The slot of each of the numbers 0 to ``size`` - 1, each slot taken once."""
    half = np.uint64(max((size - 1).bit_length() + 1, 2) // 2)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, left = np.array(numbers, dtype=np.uint64), np.arange(len(numbers))
    while len(left):
        value = out[left]
        high, low = value >> half, value & mask
        for i in range(ROUNDS):
            key = np.uint64((seed * ROUNDS + i) & ((1 << 64) - 1))
            high, low = low, high ^ (mix(low ^ mix(np.array([key]))) & mask)
        out[left] = high << half | low
        left = left[out[left] >= np.uint64(size)]
    return out.astype(np.int64)


def shard_file(folder: str, shard: int) -> str:
    """Path of a shard."""
    return f"{folder}/shard-{shard:08d}.bin"


def write_training_order(docs: DataFrame, tokenizer: str, folder: str, seed: int = 0, length: int = 1024,
                         shard_slots: int = 1024, end_id: int = 2, pad_id: int = 0) -> DataFrame:
    """Pack all texts into sequences of ``length`` ids and write them to ``folder`` in training order.

    Returns one row per slot: its shard and byte offset there, the sequence it
    holds, that sequence's tokens before padding, their checksum and the ids of
    the documents in it. The files are written when the result is computed; a
    repeated task replaces its file by an equal one. Only the last sequence is
    padded. Null texts are empty documents of one ``end_id``; documents whose id
    is null count, but are not listed; an empty table writes nothing.
    """
    tokens = token_table(docs, tokenizer, end_id)
    total = tokens.agg(F.max(F.col("position") + F.length("ids") / F.col("width"))).first()[0]
    size = -(-int(total or 0) // length)

    def place(batches):
        for batch in batches:
            rows = []
            for doc, position, width, ids in zip(*(c.to_pylist() for c in batch.columns)):
                ends = cuts(position, len(ids) // width, length)
                rows += [(doc, *divmod(position + a, length), width, ids[a * width:b * width]) for a, b in zip(ends, ends[1:])]
            doc, sequence, offset, width, ids = zip(*rows) if rows else [()] * 5
            slots = permuted(np.array(sequence, dtype=np.int64), size, seed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()), pa.array(width, pa.int32()),
                 pa.array(ids, pa.binary()), pa.array(slots), pa.array(slots // shard_slots)],
                ["doc_id", "sequence_id", "offset", "width", "ids", "slot", "shard"])

    def write(pieces: pa.Table) -> pa.Table:
        shard = pieces["shard"][0].as_py()
        dtype = np.dtype(f"<u{pieces['width'][0].as_py()}")
        first = shard * shard_slots
        rows = np.full((min(shard_slots, size - first), length), pad_id, dtype=dtype)
        pieces = pieces.sort_by([("slot", "ascending"), ("offset", "ascending")])
        used, sequence, documents = {}, {}, {}
        for slot, seq, doc, offset, ids in zip(*(pieces[c].to_pylist() for c in ("slot", "sequence_id", "doc_id", "offset", "ids"))):
            ids = np.frombuffer(ids, dtype=dtype)
            rows[slot - first, offset:offset + len(ids)] = ids
            used[slot], sequence[slot] = offset + len(ids), seq
            documents.setdefault(slot, []).extend([] if doc is None else [doc])
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path)
        part = f"{path}/.{uuid.uuid4().hex}"
        with files.open_output_stream(part) as out:
            out.write(rows.tobytes())
        files.move(part, shard_file(path, shard))
        slots = sorted(used)
        return pa.table({
            "slot": slots, "shard": [shard] * len(slots),
            "byte_offset": [(s - first) * length * dtype.itemsize for s in slots],
            "sequence_id": [sequence[s] for s in slots], "n_tokens": [used[s] for s in slots],
            "ids_crc32": [zlib.crc32(rows[s - first, :used[s]].astype("<u4").tobytes()) for s in slots],
            "doc_ids": pa.array([documents[s] for s in slots], pa.list_(pa.int64()))})

    placed = tokens.select("doc_id", "position", "width", "ids").mapInArrow(
        place, "doc_id long, sequence_id long, offset long, width int, ids binary, slot long, shard long")
    return placed.groupBy("shard").applyInArrow(write, SLOTS)


def read_slots(folder: str, first: int, count: int, length: int = 1024, shard_slots: int = 1024,
               dtype: str = "<u2") -> np.ndarray:
    """Sequences of ``count`` slots from ``first`` on, read without the files' other rows."""
    files, path = FileSystem.from_uri(folder)
    rows, stride = [], length * np.dtype(dtype).itemsize
    while count > 0:
        shard, at = divmod(first, shard_slots)
        n = min(count, shard_slots - at)
        with files.open_input_file(shard_file(path, shard)) as file:
            data = file.read_at(n * stride, at * stride)
        rows.append(np.frombuffer(data, dtype=dtype).reshape(-1, length))
        first, count = first + n, count - n
    return np.concatenate(rows)
