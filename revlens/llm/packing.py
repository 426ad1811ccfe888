"""Best-fit packing of tokenized documents into fixed-length training sequences.

Lengths are whole numbers up to the capacity, so documents and gaps of one size
are interchangeable. Packing therefore runs in bulk steps over sizes:

1. count the pieces of each length (at most `capacity` counters);
2. take the lengths from long to short. All pieces of a length go to the
   smallest gaps that still hold them (the successor in gap order); where more
   pieces than gaps want a place, their rank decides; filled gaps are updated,
   and the step repeats until the length is placed. Without a gap, sequences open;
3. every piece finds its own place from its length and its rank in that length.

The result equals one-by-one best-fit-decreasing. Only step 2 runs in one place,
and its size depends on the capacity, not on the corpus. Ranks come from slices
of the sorted pieces, so one very common length is spread over many tasks.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tokens import encoder
from revlens.operators.running import running
from revlens.session import materialize


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize documents and cut those over `capacity` ids: doc_id, piece, start, length, ids_crc32.

    A document's first piece takes the remainder; the others are full. NULL text
    counts as empty and still has its end id.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        for batch in batches:
            ids, counts = encode(batch.column(1).to_pylist())
            ids = np.insert(ids, np.cumsum(counts), np.uint32(end_id)).astype("<u4")
            counts = counts + 1
            cuts = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), cuts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            first = (counts - (cuts - 1) * capacity)[row]
            start = np.where(piece > 0, first + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first)
            at = (np.cumsum(counts) - counts)[row] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at, at + length, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(crc, pa.int64()),
            })

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_fit_places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows of length, first rank, first sequence, offset.

    Row by row, pieces of ranks from `first rank` on lie in sequences numbered
    from `first sequence` on, at `offset`. Sorted by length and rank.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size -> runs of sequences: first, how many
    open_sizes, sequences = 0, 0  # bit s of open_sizes: some gap has size s
    rows = []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fitting = open_sizes >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                first, many = gaps[gap].pop()
            else:
                gap, first, many = capacity, sequences, -(-left // (capacity // length))
                sequences += many
            used = min(many, left)
            if used < many:
                gaps[gap].append((first + used, many - used))
            if not gaps[gap]:
                open_sizes &= ~(1 << gap)
            elif not fitting:
                open_sizes |= 1 << gap
            rows.append((length, rank, first, capacity - gap))
            if gap > length:
                gaps[gap - length].append((first, used))
                open_sizes |= 1 << (gap - length)
            rank, left = rank + used, left - used
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with columns doc_id, piece and length (1 to `capacity`).

    Sequences are filled without holes from offset 0. An empty table stays empty.
    """
    pieces = materialize(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places = pieces.sparkSession.sparkContext.broadcast(best_fit_places(counts, capacity))
    ranked = running(pieces, ["length"], ["doc_id", "piece"], sums={"rank": F.lit(1)}, inclusive=False)
    names = pieces.columns

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        key = table[:, 0] << 40 | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in ("length", "rank"))
            row = table[np.searchsorted(key, length << 40 | rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                names=[*names, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(placed, f"{schema}, sequence_id long, offset long")
