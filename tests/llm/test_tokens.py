"""Tokens, packing and training order against the tokenizers themselves."""

import os
import zlib

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tests.llm.test_cleaning import ODD, make, prose
from tidecast.llm import merge_dropout
from tidecast.llm.merge_dropout import PieceCoder, encode_documents
from tidecast.llm.packing import pack
from tidecast.llm.tokens import WordTokenizer
from tidecast.llm.training_order import permuted, read_slots, write_training_order

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_words_give_the_tokenizers_ids():
    coder = WordTokenizer(FILE)
    texts = ODD + ["Été ΣΑΣ <|endoftext|> x", "a ̈b it's  OK z\x1fq\x1ck l", prose(1, 500)]
    for text, ids in zip(texts, coder.encode(pa.array(texts))):
        assert np.frombuffer(ids, coder.dtype).tolist() == coder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_cover_every_token_once(spark):
    texts = ODD + [prose(i, 40 * i + 1) for i in range(30)]
    coder = WordTokenizer(FILE)
    want = {i: np.append(np.frombuffer(x, coder.dtype), 2).astype("<u4") for i, x in enumerate(coder.encode(pa.array(texts)))}
    rows = pack(make(spark, texts).repartition(5), FILE, window=256).collect()
    places, found = set(), {i: 0 for i in want}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == found[r.doc_id] and r.length > 0 and r.doc_tokens == len(want[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(want[r.doc_id][r.start:r.start + r.length].tobytes())
        found[r.doc_id] += r.length
        places.update(r.sequence_id * 256 + r.offset + i for i in range(r.length))
        assert r.offset + r.length <= 256
    assert found == {i: len(x) for i, x in want.items()}
    assert places == set(range(sum(found.values())))
    assert pack(make(spark, texts).limit(0), FILE).count() == 0


def test_permutation_takes_each_slot_once():
    for size in (1, 2, 3, 100, 4097):
        slots = permuted(np.arange(size), size, seed=5)
        assert sorted(slots) == list(range(size))
    assert (permuted(np.arange(100), 100, 1) != permuted(np.arange(100), 100, 2)).mean() > 0.9


def test_training_order_round_trip(spark, tmp_path):
    texts = ODD + [prose(i, 30 * i + 1) for i in range(40)]
    docs, folder = make(spark, texts), f"{tmp_path}/order"
    slots = {r.slot: r for r in write_training_order(docs, FILE, folder, seed=3, length=64, shard_slots=16).collect()}
    assert sorted(slots) == list(range(len(slots)))
    rows = read_slots(folder, 0, len(slots), length=64, shard_slots=16)
    assert (read_slots(folder, 13, 20, length=64, shard_slots=16) == rows[13:33]).all()
    stream = np.concatenate([rows[r.slot, :r.n_tokens] for r in sorted(slots.values(), key=lambda r: r.sequence_id)])
    coder = WordTokenizer(FILE)
    want = [np.frombuffer(x, coder.dtype).tolist() for x in coder.encode(pa.array(texts))]
    assert sum(map(len, want)) + len(want) == len(stream)
    ends = np.flatnonzero(stream == 2)
    assert sorted(x.tolist() for x in np.split(stream, ends + 1)[:-1]) == sorted(x + [2] for x in want)
    assert {d for r in slots.values() for d in r.doc_ids} == set(range(len(texts)))
    assert write_training_order(docs.limit(0), FILE, folder).count() == 0


def test_merge_dropout_varies_and_decodes(spark):
    texts = ODD + ["  a\n b\t c  ", "ab" * 200 + " 漢😀", "a▁b", prose(1, 400), prose(1, 400), "The theatre the theatre"]
    coder, model = PieceCoder(PIECES), SentencePieceProcessor(model_file=PIECES)
    for text, ids in zip(texts, coder.encode(pa.array(texts), dropout=0)):
        assert "▁" in (text or "") or ids.tolist() == model.encode(text or "")
    varied = [coder.encode(pa.array(texts), seed, 0.3) for seed in range(3)]
    assert all(coder.decode(x) == (t or "") for ids in varied for t, x in zip(texts, ids))
    assert len({x[-3].tobytes() for x in varied}) == 3
    rows = encode_documents(make(spark, texts), PIECES, seed=1, dropout=0.3).collect()
    assert all(r.lossless for r in rows)
    assert {r.doc_id: r.ids for r in rows} == {i: x.tolist() for i, x in enumerate(varied[1])}


def test_each_occurrence_of_a_word_draws_its_own_merges():
    coder, times = PieceCoder(PIECES), 4000
    long, *short = coder.encode(pa.array([" ".join([w] * times) for w in ("internationalisation", "a", "I", "s", "t")]), 1, 0.1)
    starts = np.flatnonzero([coder.bytes[i].startswith(b" ") for i in long.tolist()])
    assert len({x.tobytes() for x in np.split(long, starts[1:])}) > 50
    for ids in short:  # one possible merge, with the space before
        assert 0.08 < len(ids) / times - 1 < 0.12


def test_queue_and_arrays_merge_alike(monkeypatch):
    coder, texts = PieceCoder(PIECES), pa.array([prose(1, 300), "Responsibility of internationalisation  ,  x"])
    arrays = coder.encode(texts, 4, 0.2)
    monkeypatch.setattr(merge_dropout, "LONG", 0)
    assert [x.tolist() for x in coder.encode(texts, 4, 0.2)] == [x.tolist() for x in arrays]
