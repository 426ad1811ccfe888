"""A token-id store of directly addressable codes.

Every document becomes token ids followed by an end id, laid out in ascending
document order. The store is a Parquet table, so Spark commits and retries its
writes; each row is a segment that holds whole documents:

    shard, first    which range of documents, and the ids before it in that range
    docs, counts    the segment's document ids and how many token ids each has
    chunks          one byte string per level: an id's lowest 8 bits are on level
                    0, the next 8 on level 1, and so on, for ids that need them
    more            one bitmap per level: bit i says that code i goes on
    ranks           one directory per level: set bits before every 512th bit

A code's place on the next level is the number of set bits before it. The
directory gives it at once, so any id is read without decoding its neighbours.

NULL text counts as empty and still has the end id. Rows that share a document
id are all kept, next to each other. An empty table gives an empty store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.tokens import encoder

SEGMENT_IDS = 1 << 18
_BLOCK_BYTES = 64
_PART_BYTES = 4_000_000
_SCHEMA = (
    "shard int, first long, n_ids long, docs array<long>, counts array<long>, "
    "chunks array<binary>, more array<binary>, ranks array<binary>"
)
_ARROW = pa.schema([
    ("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("docs", pa.list_(pa.int64())),
    ("counts", pa.list_(pa.int64())), *((n, pa.list_(pa.binary())) for n in ("chunks", "more", "ranks")),
])


def encode_levels(ids: np.ndarray) -> dict[str, list[bytes]]:
    """Split 32-bit ids into byte levels with continuation bitmaps and rank directories."""
    levels: dict[str, list[bytes]] = {"chunks": [], "more": [], "ranks": []}
    rest = ids.astype(np.uint32)
    while len(rest) or not levels["chunks"]:
        goes_on = rest > 255
        bits = np.packbits(goes_on, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % _BLOCK_BYTES))
        per_block = np.bitwise_count(bits).reshape(-1, _BLOCK_BYTES).sum(axis=1, dtype=np.uint32)
        levels["chunks"].append(rest.astype(np.uint8).tobytes())
        levels["more"].append(bits.tobytes())
        levels["ranks"].append(np.concatenate([[0], np.cumsum(per_block)]).astype(np.uint32).tobytes())
        rest = rest[goes_on] >> 8
    return levels


class Codes:
    """Random access to the ids of one segment."""

    def __init__(self, chunks: list[bytes], more: list[bytes], ranks: list[bytes]):
        self._chunks = [np.frombuffer(x, np.uint8) for x in chunks]
        self._more = [np.frombuffer(x, np.uint8) for x in more]
        self._ranks = [np.frombuffer(x, np.uint32) for x in ranks]

    def _rank(self, level: int, at: int) -> int:
        """Set bits before bit `at`."""
        block, bits = at // (8 * _BLOCK_BYTES), self._more[level]
        whole = bits[block * _BLOCK_BYTES : at // 8]
        last = int(bits[at // 8]) & ((1 << at % 8) - 1) if at % 8 else 0
        return int(self._ranks[level][block]) + int(np.bitwise_count(whole).sum()) + last.bit_count()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids from place `start` up to `stop`; touches only their own codes."""
        out = np.zeros(stop - start, np.uint32)
        places = np.arange(stop - start)
        for level, chunks in enumerate(self._chunks):
            if start == stop:
                break
            out[places] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(self._more[level][start // 8 : (stop + 7) // 8], bitorder="little")
            places = places[bits[start % 8 : start % 8 + stop - start].astype(bool)]
            start, stop = self._rank(level, start), self._rank(level, stop)
        return out


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of a few megabytes of text."""
    size = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // _PART_BYTES)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(lo, hi - lo)


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenize every document and write the store to `path`.

    Documents are range-partitioned by id, so each task writes one stretch of
    the order. The text's hash only splits a run of equal ids over tasks.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, first, encode = TaskContext.get().partitionId(), 0, encoder(definition.value).encode
        for batch in (part for whole in batches for part in _parts(whole)):
            ids, counts = encode(batch.column(1).to_pylist())
            ends = np.cumsum(counts)
            marked = np.insert(ids, ends, np.uint32(end_id))
            counts, ends = counts + 1, ends + np.arange(1, len(ends) + 1)
            cuts = np.flatnonzero(np.diff(ends // SEGMENT_IDS)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(counts)], strict=True):
                if lo == hi:
                    continue
                part = marked[ends[lo] - counts[lo] : ends[hi - 1]]
                row = {"shard": shard, "first": first, "n_ids": len(part), "docs": batch.column(0)[lo:hi].to_pylist(),
                       "counts": counts[lo:hi].tolist(), **encode_levels(part)}
                first += len(part)
                yield pa.RecordBatch.from_pylist([row], _ARROW)

    order = [F.col("doc_id"), F.xxhash64("text")]
    (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(segments, _SCHEMA).write.parquet(path))


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32 and the ids themselves.

    `start` counts the ids of all documents before it. The ids are little-endian
    unsigned 32-bit integers in one byte string; without `with_ids` it is NULL.
    """
    store = spark.read.parquet(path)
    per_shard = store.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per writing task, so the broadcast side is bounded by the number of tasks.
    before = per_shard.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rows = store.mapInArrow(partial(_decoded, with_ids), "shard int, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    return rows.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )


def _decoded(with_ids: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            r = {n: batch.column(n)[row].as_py() for n in batch.schema.names}
            codes, counts = Codes(r["chunks"], r["more"], r["ranks"]), np.array(r["counts"])
            ends = np.cumsum(counts)
            ids = [codes.read(a, b).astype("<u4").tobytes() for a, b in zip(ends - counts, ends, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([r["shard"]] * len(ids), pa.int32()), "doc_id": pa.array(r["docs"], pa.int64()),
                "start": pa.array(r["first"] + ends - counts), "n_tokens": pa.array(counts),
                "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()), "ids": pa.array(ids if with_ids else [None] * len(ids), pa.binary()),
            })


