"""Exact tokenization, the token store's round trip and best-fit packing, on a small made-up corpus."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from corpus import table, texts
from tokenizers import Tokenizer

from revlens.llm import packing, token_store
from revlens.llm.tokens import ChunkEncoder, read_tokenizer, tokenizer_file


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids


def test_chunks_give_the_ids_of_whole_texts(encode):
    odd = ["  a  b \n c\t d", "a\n\n b", "x  ", " 's it's 'll don't!! ''s", "日本語 テキスト です", "<|endoftext|> hi", "a <|endoftext|>b<|endoftext|>  c", "\ue000 \ue001", "\x1c a \x85 b \xa0c"]
    rows = [t for _, t in texts(4)] + odd
    ids, counts = ChunkEncoder(read_tokenizer(tokenizer_file())).encode(rows)
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == [encode(t) for t in rows]


def test_known_words_are_looked_up_on_any_line(monkeypatch, encode):
    encoder = ChunkEncoder(read_tokenizer(tokenizer_file()))
    words = [f"word{i}" for i in range(500)]
    encoder.encode([" ".join(["", *words]), *words, "\n"])
    monkeypatch.setattr(encoder, "_fresh", lambda chunks: pytest.fail(f"encoded again: {chunks}"))
    text = "\n".join(f"{a} {b}" for a, b in zip(words, reversed(words), strict=True))
    assert encoder.encode([text])[0].tolist() == encode(text)


def test_large_batches_are_encoded_in_parts(monkeypatch):
    monkeypatch.setattr(token_store, "_PART_BYTES", 10)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4, 5], "text": ["abcdef", None, "abcdef", "", "a" * 30]})
    parts = list(token_store._parts(batch))
    assert [r for p in parts for r in p.to_pylist()] == batch.to_pylist() and len(parts) == 3


def test_any_code_is_read_on_its_own():
    ids = np.random.default_rng(5).integers(0, 1 << 32, 5000, np.uint32) >> np.tile([0, 8, 16, 25], 1250).astype(np.uint32)
    levels = token_store.encode_levels(ids)
    codes = token_store.Codes(**levels)
    assert [int(codes.read(i, i + 1)[0]) for i in range(0, 5000, 7)] == ids[::7].tolist()
    assert (codes.read(513, 4099) == ids[513:4099]).all() and len(codes.read(9, 9)) == 0


def test_store_gives_back_every_document(spark, tmp_path, encode):
    rows = texts(6)
    token_store.write_store(table(spark, rows), str(tmp_path / "store"), read_tokenizer(tokenizer_file()), end_id=2)
    found = {r["doc_id"]: r for r in token_store.read_documents(spark, str(tmp_path / "store")).collect()}
    start = 0
    for i, t in rows:
        ids = np.array([*encode(t), 2], "<u4").tobytes()
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids"]) == (start, len(ids) // 4, ids)
        assert found[i]["ids_crc32"] == zlib.crc32(ids)
        start += len(ids) // 4


def test_packing_is_gapless_and_tight(spark, encode):
    rows = texts(7)
    pieces = packing.pack(packing.token_pieces(table(spark, rows), read_tokenizer(tokenizer_file()), 0, 256), 256).collect()
    by_sequence: dict = {}
    for p in pieces:
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    total = 0
    for i, t in rows:
        own = sorted((p["piece"], p["start"], p["length"], p["ids_crc32"]) for p in pieces if p["doc_id"] == i)
        ids = np.array([*encode(t), 0], "<u4")
        assert own == [(k, s, n, zlib.crc32(ids[s : s + n])) for k, (_, s, n, _) in enumerate(own)]
        assert sum(n for _, _, n, _ in own) == len(ids) and all(n == 256 for _, _, n, _ in own[1:])
        total += len(ids)
    assert len(by_sequence) <= 1.02 * total / 256 + 1
