"""Hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Scores are integer inner products of scaled vectors and have to be exact, since
they decide ties and windows. They are multiplied in residue numbers: every
component is reduced modulo a few small primes, a float32 matrix product per prime
stays below 2**24 and is therefore exact, and Chinese remaindering puts the signed
score together again. That keeps the speed of single-precision products.

The search has two passes over all rows: the first finds each anchor's best rows of its
own label, the second the best rows of other labels within a window of each of those scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 64 products of residues of at most 510 in size add up to less than 2**24.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
INNER = 64
ANCHOR_BYTES = 8 << 20
_TILE = 256, 4096
_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def primes_for(bound: int) -> tuple[int, ...]:
    """The first primes whose product tells apart all numbers from -bound to bound."""
    count, product = 0, 1
    while product <= 2 * bound:
        product *= PRIMES[count]
        count += 1
    return PRIMES[: max(count, 1)]


def _centred(numbers: np.ndarray, prime: int) -> np.ndarray:
    half = prime // 2
    return (numbers + half) % prime - half


def residues(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    return [_centred(vectors, p).astype(np.float32) for p in primes]


def products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices, given by their residues."""
    total = np.zeros((len(left[0]), len(right[0])), np.int64)
    digits: list[np.ndarray] = []
    weight = 1
    for k, prime in enumerate(primes):
        rest = np.zeros(total.shape, np.int32)
        for at in range(0, left[k].shape[1], INNER):
            part = left[k][:, at : at + INNER] @ right[k][:, at : at + INNER].T
            rest = _centred(rest + part.astype(np.int32), prime)
        for earlier, digit in zip(primes, digits, strict=False):
            rest = _centred((rest - digit) * np.int32(pow(earlier, -1, prime)), prime)
        digits.append(rest)
        total += rest.astype(np.int64) * np.int64((weight + 2**63) % 2**64 - 2**63)  # wraps, as the sum may
        weight *= prime
    return total


@dataclass
class Requests:
    """What to look for: for each request its anchor, whether the label must agree, and the allowed scores."""

    ids: np.ndarray  # per anchor
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray  # per request, ascending
    positive: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    primes: tuple[int, ...]


def _best(request: np.ndarray, score: np.ndarray, owner: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of each request, ties to the smaller id; an id counts once, at its best score."""
    order = np.lexsort((-score, owner, request))
    request, score, owner = request[order], score[order], owner[order]
    new = np.ones(len(request), bool)
    new[1:] = (request[1:] != request[:-1]) | (owner[1:] != owner[:-1])
    request, score, owner = request[new], score[new], owner[new]
    order = np.lexsort((owner, -score, request))
    request, score, owner = request[order], score[order], owner[order]
    place = np.arange(len(request)) - np.searchsorted(request, request)
    return request[place < k], score[place < k], owner[place < k]


def _scan(wanted: Requests, scale: float, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The k best of this task's rows for every request."""
    asked = residues(wanted.vectors, wanted.primes)
    found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    least = wanted.low.copy()  # what a row must reach to be among the best so far
    for batch in batches:
        for at in range(0, batch.num_rows, _TILE[1]):
            part = batch.slice(at, _TILE[1])
            ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
            rows = residues(_scaled(part.column(2).flatten().to_numpy().reshape(len(ids), -1), scale), wanted.primes)
            fresh = [found]
            for a in range(0, len(wanted.ids), _TILE[0]):
                scores = products([r[a : a + _TILE[0]] for r in asked], rows, wanted.primes)
                lo, hi = np.searchsorted(wanted.anchor, [a, a + _TILE[0]])
                own = wanted.anchor[lo:hi]
                scores = scores[own - a]
                fits = (scores >= least[lo:hi, None]) & (scores <= wanted.high[lo:hi, None])
                fits &= ((wanted.labels[own, None] == labels) == wanted.same_label) & (wanted.ids[own, None] != ids)
                if np.count_nonzero(fits) > 4 * k * len(own) and len(ids) > k:
                    ranked = np.where(fits, scores, _LOWEST)
                    fits &= scores >= np.partition(ranked, len(ids) - k, axis=1)[:, len(ids) - k, None]
                request, row = np.nonzero(fits)
                fresh.append((request + lo, scores[request, row], ids[row]))
            found = _best(*(np.concatenate(c) for c in zip(*fresh, strict=True)), k)
            full = np.flatnonzero(np.diff(found[0], append=-1))  # last of each request
            full = full[full - np.searchsorted(found[0], found[0][full]) == k - 1]
            least[found[0][full]] = found[1][full]
    request, score, owner = found
    yield pa.RecordBatch.from_pydict({
        "anchor_id": pa.array(wanted.ids[wanted.anchor[request]], pa.int64()), "positive_id": pa.array(wanted.positive[request], pa.int64()),
        "id": pa.array(owner, pa.int64()), "score": pa.array(score, pa.int64()),
    })


def _scaled(vectors: np.ndarray, scale: float) -> np.ndarray:
    return np.floor(scale * vectors).astype(np.int64)


def _search(rows: DataFrame, wanted: Requests, scale: float, k: int) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast(wanted)
    found = rows.mapInArrow(lambda b: _scan(sent.value, scale, k, b), "anchor_id long, positive_id long, id long, score long")
    once = found.groupBy("anchor_id", "positive_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")  # k rows of each task at most
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: float = 256
) -> DataFrame:
    """For each anchor and each of its best `positives` rows of one label, the best `negatives` of other labels.

    Both tables have, in this order, a long id, an integer label and an array of numbers. A
    component x counts as floor(scale * x). A negative's score lies within `window` percent of
    the positive's. Higher scores come first, ties go to the smaller id; no row is its own partner.

    Rows with a NULL id or label, or a vector that is NULL, holds NULL or non-finite numbers, has another
    length than most or would exceed 64-bit scores, take no part. Of anchors that share an id the
    one with the smallest label and vector counts; other rows of one id count once, at their best score.
    Anchors go out in parts of bounded size, each against all rows.
    """
    rows, anchors = (_usable(t, scale) for t in (rows, anchors))
    spark = rows.sparkSession
    sizes = rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("count"), F.max("length").alias("length"))
    usual = sizes.orderBy(F.desc("count"), "n").first()
    if usual is None or usual["n"] == 0:
        return spark.createDataFrame([], RESULT)
    rows, anchors = (t.where(F.size("vector") == usual["n"]) for t in (rows, anchors))
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "vector", "length")).alias("a")).select("id", "a.*")
    size = anchors.agg(F.count("*").alias("count"), F.max("length").alias("length")).first()
    primes = primes_for(int(max(usual["length"], size["length"] or 0) * 1.001) + 1)
    rows = rows.select("id", "label", "vector")
    parts = max(1, -(-size["count"] * usual["n"] * 8 // ANCHOR_BYTES))
    found = []
    for part in range(parts):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).select("id", "label", "vector").toArrow()
        if not chosen.num_rows:
            continue
        ids, labels = (chosen.column(c).to_numpy() for c in (0, 1))
        vectors = _scaled(chosen.column(2).combine_chunks().flatten().to_numpy().reshape(len(ids), -1), scale)
        every = np.arange(len(ids))
        own = Requests(ids, labels, vectors, every, ids, np.full(len(ids), _LOWEST), np.full(len(ids), _HIGHEST), True, primes)
        best = _search(rows, own, scale, positives).toArrow()
        order = np.argsort(ids)
        anchor = order[np.searchsorted(ids, best["anchor_id"].to_numpy(), sorter=order)]
        line = np.argsort(anchor, kind="stable")
        score = best["score"].to_numpy()[line]
        low, high = (np.array([f(int(s)) for s in score], np.int64) for f in (lambda s: -(-window[0] * s // 100), lambda s: window[1] * s // 100))
        near = Requests(ids, labels, vectors, anchor[line], best["id"].to_numpy()[line], low, high, False, primes)
        scores = spark.createDataFrame(best.select(["anchor_id", "id", "score"]).rename_columns(["anchor_id", "positive_id", "positive_score"]))
        found.append(_search(rows, near, scale, negatives).join(scores, ["anchor_id", "positive_id"]))
    if not found:
        return spark.createDataFrame([], RESULT)
    together = found[0]
    for more in found[1:]:
        together = together.union(more)
    return together.select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _usable(table: DataFrame, scale: float) -> DataFrame:
    """Rows that take part, with the squared length of their scaled vector, which bounds every score."""
    table = table.toDF("id", "label", "vector").select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector")
    )
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x * scale) + 1, F.lit(2.0)))
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~bad
    return table.where(whole).withColumn("length", squares).where(F.col("length") < 2.0**61)
