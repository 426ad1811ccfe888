"""Text blocks that ask shared questions about their keys.

Operators that need corpus-wide counts of very many small keys (word windows,
words, byte windows) would shuffle one row per key and document. Instead:

1. documents are kept as blocks of a few megabytes of compressed text;
2. a block sends its distinct keys, sorted, to the shards of the key range: one
   row of packed numbers per shard and block, so a key that is very common
   arrives at most once from each block;
3. each shard answers every block with one packed value per key;
4. the answers are joined back to the block's text, in key order.

All steps are ordinary Spark tables and joins. There are as many shards as
blocks, so a shard's share of the keys does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.worker import give_back, giving_back
from revlens.session import materialize

BLOCK_BYTES = 6_000_000
_CODEC = pa.Codec("zstd", compression_level=3)
# Stands for a missing document id in blocks, and sorts before all others. Results turn it back with `with_missing_ids`.
NO_ID = -(2**63)
BLOCK_SCHEMA = "block long, ids array<long>, sizes array<long>, text binary"


def block_batch(block: int, ids: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "block": pa.array([block], pa.int64()), "ids": pa.array([ids], pa.list_(pa.int64())),
        "sizes": pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
        "text": pa.array([_CODEC.compress(b"".join(texts), asbytes=True)], pa.binary()),
    })


def block_texts(sizes: np.ndarray, text: bytes) -> list[bytes]:
    ends = np.cumsum(sizes).tolist()
    data = _CODEC.decompress(text, ends[-1], asbytes=True) if ends and ends[-1] else b""
    return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def write_blocks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = BLOCK_BYTES) -> DataFrame:
    """Store documents as blocks of about `size` bytes and read them back. NULL text becomes empty text."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            filled = np.cumsum([len(t) for t in texts]) // size
            cuts = np.flatnonzero(np.diff(filled)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(texts)], strict=True):
                if hi > lo:
                    yield block_batch(block, ids[lo:hi], texts[lo:hi])
                    block += 1

    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return materialize(rows.mapInArrow(packed, BLOCK_SCHEMA), "blocks", by="block")


def with_missing_ids(results: DataFrame) -> DataFrame:
    """Results of blocks with NULL where a document had no id."""
    return results.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, list[bytes]]]:
    """Rows of a block table one at a time: other columns, document ids, texts."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {n: batch.column(n)[i] for n in batch.schema.names}
            sizes = row.pop("sizes").values.to_numpy()
            yield row, row.pop("ids").values.to_numpy(), block_texts(sizes, row.pop("text").as_py())


Keys = Callable[[np.ndarray, list[bytes], np.ndarray], tuple[np.ndarray, ...]]
Answer = Callable[..., np.ndarray]


def ask(
    blocks: DataFrame, keys: Keys, answer: Answer, name: str = "answers", earlier: str = "", key_bytes: int = 8, squeeze: bool = False,
    total: Answer | None = None, gathered: bool = True, more: bool = False,
) -> DataFrame:
    """Add to each block a column `name`: what `answer` says about each of its keys, in ascending key order.

    keys(ids, texts, answers) gives a block's distinct 64-bit keys in ascending order
    and a number (or a row of them) for each, and optionally a place for each, also
    ascending, that chooses the shard instead of the key; it also gets the answers in the column `earlier`, if named. answer(group, numbers) gets the keys of one shard as group
    numbers 0, 1, ... and returns one int64 (or a row of them) per entry. A key may repeat,
    if its numbers tell the entries apart. With key_bytes=4 keys of one
    shard that agree in their lowest 32 bits count as one key, so a sum over a key
    can be too large but never too small. With squeeze=True all is compressed on its
    way, which pays for many keys with mostly small numbers.

    total(keys, said) gets every distinct key of a shard once, with what was answered, and returns
    numbers that the blocks carry in a column `<name>_total`, those of each shard in one place.
    With gathered=False the answers are written as the shards give them and gathered by block when they are read. That saves disk
    where they are large and read only once, since the questions are gone by then.
    With more=True an answer also has a varying count of further numbers for each entry: answer(group, numbers, first)
    gets the place of each block's first entry as well and returns the rows, these counts and all further numbers, and the
    blocks carry the latter in a column `<name>_more`.
    """
    pack = _squeezed if squeeze else _packed
    shards = max(1, blocks.count())

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids, texts in each_block(iter([batch])):
                found, numbers, *place = keys(ids, texts, answers(row, earlier))
                if not len(found):
                    continue
                shard = (((place or [found])[0] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
                if key_bytes == 4:
                    found = found.astype(np.uint32)
                edges = np.flatnonzero(np.diff(shard, prepend=-1))
                stops = [*edges[1:], len(shard)]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(shard[edges], pa.int64()), "block": pa.array([row["block"].as_py()] * len(edges), pa.int64()),
                    "keys": pa.array([
                        _squeezed(np.diff(found[a:b], prepend=found.dtype.type(0))) if squeeze else found[a:b].tobytes()
                        for a, b in zip(edges, stops, strict=True)
                    ], pa.binary()),
                    "numbers": pa.array([pack(numbers[a:b]) for a, b in zip(edges, stops, strict=True)], pa.binary()),
                })

    def answered(group: pa.Table) -> pa.Table:
        kind = np.uint32 if key_bytes == 4 else np.uint64
        found = [np.cumsum(_unpacked(k).astype(kind), dtype=kind) if squeeze else np.frombuffer(k, kind) for k in group["keys"].to_pylist()]
        ends, further, totals = np.cumsum([len(f) for f in found]), [None] * len(found), [None] * len(found)
        found = np.concatenate(found)
        distinct, at = np.unique(found, return_inverse=True)
        numbers = np.concatenate([_unpacked(n) for n in group["numbers"].to_pylist()])
        if more:
            said, sizes, others = answer(at, numbers, np.append(0, ends[:-1]))
            further = [pack(o) if len(o) else None for o in np.split(others, np.append(0, np.cumsum(sizes))[ends[:-1]])]
        else:
            said = answer(at, numbers)
        if total:
            one = np.empty(len(distinct), np.int64)
            one[at] = np.arange(len(at))
            totals[0] = _packed(total(distinct, said[one]))
        parts = np.split(said, ends[:-1])
        return pa.table({
            "block": group["block"], "shard": group["shard"], "said": pa.array([pack(p) for p in parts], pa.binary()),
            "total": pa.array(totals, pa.binary()), "more": pa.array(further, pa.binary()),
        })

    def replied(group: pa.Table) -> pa.Table:
        replies = answered(group)
        give_back()
        return replies

    extra = ["total"] * bool(total) + ["more"] * more
    replies = (
        blocks.mapInArrow(giving_back(sent), "shard long, block long, keys binary, numbers binary")
        .groupBy("shard").applyInArrow(replied, "block long, shard long, said binary, total binary, more binary")
    )
    if not gathered:
        replies = materialize(replies, "replies", free=True)
    # One row per shard in each list. A block without keys gets no answers.
    replies = replies.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "said", *extra))).alias("replies"))
    if gathered:
        replies = materialize(replies, "replies", free=True)
    return blocks.join(replies, "block", "left").select(
        blocks["*"], F.col("replies.said").alias(name), *[F.col(f"replies.{e}").alias(f"{name}_{e}") for e in extra]
    )


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers in the fewest bytes each that hold them all, after a byte with that count."""
    top = int(numbers.max(initial=0))
    kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.int64) if top <= np.iinfo(k).max)
    kind = np.int64 if int(numbers.min(initial=0)) < 0 else kind
    return bytes([np.dtype(kind).itemsize]) + numbers.astype(kind).tobytes()


def _squeezed(numbers: np.ndarray) -> bytes:
    """Numbers, or rows of them, compressed with equal bytes of all rows side by side, after a zero and both sizes."""
    rows = np.ascontiguousarray(numbers.astype(np.int64)).view(np.uint8).reshape(len(numbers), -1)
    return bytes(1) + np.array(rows.shape, np.int64).tobytes() + _CODEC.compress(rows.T.tobytes(), asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    if data[0] == 0:
        size, width = np.frombuffer(data, np.int64, 2, offset=1).tolist()
        planes = np.frombuffer(_CODEC.decompress(data[17:], size * width, asbytes=True), np.uint8)
        return np.ascontiguousarray(planes.reshape(width, size).T).view(np.int64).ravel()
    return np.frombuffer(data, {1: np.uint8, 2: np.uint16, 4: np.uint32, 8: np.int64}[data[0]], offset=1).astype(np.int64)


def answers(row: dict, name: str) -> np.ndarray:
    """The answers in column `name` of a block's row as one array, in ascending key order."""
    said = (row[name].as_py() or []) if name else []
    return np.concatenate([np.empty(0, np.int64), *(_unpacked(s) for s in said if s)])
