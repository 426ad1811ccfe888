"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns each vector into a code of at most
64 signs. Codes are cut into bytes, and each byte position has its own index. Two
codes that differ in at most r of their bits agree in some byte up to r // bytes
bits, so probing every index that far finds every code within the radius. What
is found is ranked by exact distance on the original vectors.

The radius comes from the sample, too: it covers 99 % of true neighbour pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000
QUERY_NUMBERS = 1 << 22  # vector components of the queries sent at once
_INDEX_ROWS = 8_192
_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8))


@dataclass
class Codes:
    """The learned mapping from vectors to binary codes, and the search radius in bits."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, k: int, rounds: int = 30) -> Codes:
    """Principal axes, then the rotation that brings the sample closest to the corners of a cube."""
    centre = sample.mean(axis=0)
    _, _, axes = np.linalg.svd(sample - centre, full_matrices=False)
    axes = axes[:64].T
    flat = (sample - centre) @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(7).normal(size=(axes.shape[1], axes.shape[1])))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (left @ right).T
    codes = Codes(centre, axes @ turn)
    bits, asked = codes.encode(sample), np.arange(0, len(sample), max(1, len(sample) // 200))
    distance = ((sample[asked, None, :] - sample[None]) ** 2).sum(axis=2) if len(sample) * len(asked) < 1e6 else np.stack(
        [((sample - sample[a]) ** 2).sum(axis=1) for a in asked]
    )
    nearest = np.argsort(distance, axis=1)[:, 1 : k + 1]
    apart = _NEAR[bits[nearest] ^ bits[asked, None]].sum(axis=2)
    codes.radius = int(np.quantile(apart, 0.99)) if apart.size else 64
    return codes


class ByteIndexes:
    """One index per byte of the codes of a block of rows."""

    def __init__(self, codes: np.ndarray, radius: int):
        self._codes, self._radius = codes, radius
        self._order = np.argsort(codes, axis=0, kind="stable")
        self._bounds = np.stack([np.searchsorted(np.sort(c), np.arange(257)) for c in codes.T])
        self._flips = np.flatnonzero(_NEAR <= radius // codes.shape[1]).astype(np.uint8)

    def within(self, code: np.ndarray, least: int) -> np.ndarray:
        """Rows within the radius of `code`; at least the `least` closest codes."""
        found = np.zeros(len(self._codes), bool)
        for byte, value in enumerate(code):
            near = (self._flips ^ value).astype(int)
            starts, stops = self._bounds[byte][near], self._bounds[byte][near + 1]
            sizes = stops - starts
            at = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
            found[self._order[at, byte]] = True
        rows = np.flatnonzero(found)
        rows = rows[_NEAR[self._codes[rows] ^ code].sum(axis=1) <= self._radius]
        if len(rows) >= min(least, len(self._codes)):
            return rows
        return np.argsort(_NEAR[self._codes ^ code].sum(axis=1), kind="stable")[:least]


def _usable(vectors: DataFrame) -> DataFrame:
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` nearest rows of `vectors` for each query: query_id, rank, vec_id, score (Euclidean distance).

    Both tables have a long id and an array of numbers, in this order. A row is
    no neighbour of its own id; ties go to the smaller id. Vectors that are NULL,
    all zero, hold NULL or non-finite numbers, or have another length than most
    take no part. Repeated query rows count once; of different vectors with one id, the
    smallest is searched for. Queries go out in bounded parts, each against all rows.
    """
    vectors = _usable(vectors.toDF("id", "vector").withColumn("vector", F.col("vector").cast("array<double>")))
    queries = _usable(queries.toDF("id", "vector").withColumn("vector", F.col("vector").cast("array<double>")))
    spark = vectors.sparkSession
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (t.where(F.size("vector") == lengths["n"]) for t in (vectors, queries))
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    share = SAMPLE_ROWS / lengths["count"]
    chosen = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * SAMPLE_ROWS)
    sample = np.array([r["vector"] for r in chosen.collect()] or [[1.0] * lengths["n"]])
    codes = learn_codes(sample, k)
    parts = -(-queries.count() * lengths["n"] // QUERY_NUMBERS)
    found = []
    for part in range(parts):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).collect()
        asked = np.array([r["id"] for r in rows], np.int64), np.array([r["vector"] for r in rows]).reshape(len(rows), -1)
        sent = spark.sparkContext.broadcast(asked)
        found.append(vectors.mapInArrow(lambda b, sent=sent: _search(codes, *sent.value, k, b), schema))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    together = found[0]
    for more in found[1:]:
        together = together.union(more)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")  # k rows of each task at most
    return together.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search(codes: Codes, query_ids: np.ndarray, queries: np.ndarray, k: int,
            batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The k nearest of this task's rows for every query."""
    bits = codes.encode(queries) if len(queries) else np.empty((0, 8), np.uint8)
    best: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0), np.empty(0, np.int64))] * len(queries)
    for batch in batches:
        for at in range(0, batch.num_rows, _INDEX_ROWS):
            part = batch.slice(at, _INDEX_ROWS)
            ids, rows = part.column(0).to_numpy(), _matrix(part)
            index = ByteIndexes(codes.encode(rows), codes.radius)
            for q in range(len(queries)):
                near = index.within(bits[q], k + 1)
                near = near[ids[near] != query_ids[q]]
                score = np.concatenate([best[q][0], np.sqrt(((rows[near] - queries[q]) ** 2).sum(axis=1))])
                owner = np.concatenate([best[q][1], ids[near]])
                first = np.lexsort((owner, score))[:k]
                best[q] = score[first], owner[first]
    for q, (score, owner) in enumerate(best):
        if len(score):
            yield pa.RecordBatch.from_pydict(
                {"query_id": pa.array(np.full(len(score), query_ids[q])), "vec_id": pa.array(owner), "score": pa.array(score)}
            )
