"""Groups of near-duplicate documents by SetSketch registers and exact confirmation.

1. A document's word shingles give a sketch: each register holds the minimum of
   an exponential hash over the set, on an exponentially spaced, truncated scale.
   Documents with the same set are one class from here on.
2. Bands of registers are grouped. Classes that share a band, directly or through
   others, form a cluster; only a bucket's smallest member is linked to the rest.
3. Inside a cluster the registers of two sets give the likeliest similarity. Pairs
   that can reach the threshold are compared on their full sets. A pair is skipped
   only when both are already known to be in one component.
4. A cluster too large for one task is confirmed in blocks that share a few rows.
   Rows still outside its largest component are then compared with every block,
   so no link is lost and no task holds more than two blocks.

With 28 bands of 5 registers, a pair just at 0.8 shares no band once in 60,000 times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import components
from revlens.llm.hashing import Sequence, mix, words
from revlens.session import materialize

BANDS, ROWS = 28, 5
BASE = 1.001
TOP = 65_535
_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP_BYTES = 1 << 20

# Shingles that one task confirms together (about 70 MB of hashes and text), and what a row weighs beside its own.
BLOCK = 1 << 22
_ROW = 64
# Rows of a large cluster that all its blocks share.
_SHARED = 16


def shingle_sets(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in a row, ascending in each, and where each text's begin.

    Words are lower-cased for A-Z. A text with fewer words than `length` has one
    shingle of them all; one without words has none.
    """
    starts, _, hashes = words(b"\n".join(texts), lower=True)
    first = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    document = np.repeat(np.arange(len(texts)), np.diff(first))
    sequence, n = Sequence(hashes), len(hashes)
    whole = np.flatnonzero(document[: max(0, n - length + 1)] == document[length - 1 :])
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < length))
    shingles = np.concatenate([sequence.spans(whole, whole + length), sequence.spans(first[short], first[short + 1])])
    owner = np.concatenate([document[whole], short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[new], owner[new]
    return shingles, np.searchsorted(owner, np.arange(len(texts) + 1))


def registers(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers (one row per non-empty set) of sets laid out one after another."""
    full = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(full), len(_SEEDS)), np.uint16)
    for i, seed in enumerate(_SEEDS if len(full) else []):
        x = (shingles ^ seed) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        least = (np.minimum.reduceat(x, full).astype(float) + 0.5) / 2.0**64
        scale = np.floor(1 - np.log(-np.log1p(-least)) / np.log(BASE))
        out[:, i] = np.clip(scale, 0, TOP)
    return out


def likeliest(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Joint maximum-likelihood similarity of one set to others, from which registers are larger, equal or smaller."""
    larger, smaller = (others < sketch).sum(axis=1), (others > sketch).sum(axis=1)
    u = size / (size + sizes)
    best, found = np.full(len(others), -np.inf), np.zeros(len(others))
    for j in np.linspace(0, 1, 41):
        a, b = (-np.log1p(-np.clip(p, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE) for p in (u - (1 - u) * j, 1 - u - u * j))
        fit = larger * np.log(a) + smaller * np.log(b) + (len(sketch) - larger - smaller) * np.log(np.clip(1 - a - b, 1e-9, 1))
        found, best = np.where(fit > best, j, found), np.maximum(fit, best)
    return found


def _sketches(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch.column(1).to_pylist()]
        cuts = np.flatnonzero(np.diff(np.cumsum([len(t) for t in texts]) // _STEP_BYTES)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(texts)], strict=True):
            shingles, bounds = shingle_sets(texts[lo:hi], length)
            full = np.flatnonzero(np.diff(bounds))
            marks = np.zeros((2, hi - lo), np.uint64)
            if len(full):
                marks[:, full] = [np.add.reduceat(mix(shingles + np.uint64(k)), bounds[full]) for k in (1, 2)]
            sketch = registers(shingles, bounds).reshape(len(full), BANDS, ROWS).astype(np.uint64)
            band = mix(np.broadcast_to(np.arange(BANDS, dtype=np.uint64), sketch.shape[:2]) + np.uint64(7))
            for k in range(ROWS):
                band = mix(band ^ sketch[:, :, k])
            bands: list = [[]] * (hi - lo)
            for row, values in zip(full, band.view(np.int64), strict=True):
                bands[row] = values
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0)[lo:hi], "n_shingles": pa.array(np.diff(bounds)),
                "mark_a": pa.array(marks[0].view(np.int64)), "mark_b": pa.array(marks[1].view(np.int64)),
                "bands": pa.array(bands, pa.list_(pa.int64())),
            })


def _confirmed(length: int, percent: int, group: pa.Table) -> pa.Table:
    """Components of the rows of one block over links whose full sets are similar enough.

    Rows with the same `label` are known to be in one component already.
    """
    ids = group["doc_id"].to_numpy()
    shingles, bounds = shingle_sets([t or b"" for t in group["text"].to_pylist()], length)
    sketch, sizes = registers(shingles, bounds), np.diff(bounds)
    label = np.unique(group["label"].to_numpy(), return_inverse=True)[1]
    members: dict[int, list[int]] = {}
    for row, known in enumerate(label.tolist()):
        members.setdefault(known, []).append(row)
    middle = np.median(sketch, axis=0)
    waiting = dict.fromkeys(np.argsort((sketch != middle).sum(axis=1), kind="stable").tolist())
    while waiting:
        largest = max(members, key=lambda k: len(members[k]))
        # Links inside the largest component do not matter, so only its rows can be left out.
        row = next((i for i in waiting if label[i] != largest or len(members[largest]) == 1), None)
        if row is None:
            break
        del waiting[row]
        low, high = np.minimum(sizes, sizes[row]), np.maximum(sizes, sizes[row])
        near = np.flatnonzero((label != label[row]) & (100 * low >= percent * high))
        near = near[(sketch[near] == sketch[row]).mean(axis=1) >= percent / 100 - 0.3]
        near = near[likeliest(sketch[row], sizes[row], sketch[near], sizes[near]) >= percent / 100 - 0.25]
        own = shingles[bounds[row] : bounds[row + 1]]
        for other in near:
            if label[other] == label[row]:
                continue
            theirs = shingles[bounds[other] : bounds[other + 1]]
            at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
            shared = int((own[at] == theirs).sum())
            if 100 * shared >= percent * (len(own) + len(theirs) - shared):
                keep, gone = sorted((label[row], label[other]), key=lambda k: -len(members[k]))
                moved = members.pop(gone)
                label[moved] = keep
                members[keep] += moved
    smallest = np.empty(len(ids), np.int64)
    for rows in members.values():
        smallest[rows] = ids[rows].min()
    return pa.table({"cluster": group["cluster"], "class_id": ids, "component_id": smallest})


def _blocks(weight: str, block: int) -> Column:
    return F.ceil(F.sum(F.col(weight) + _ROW) / block).cast("int")


def _confirmed_clusters(members: DataFrame, confirm: Callable[[DataFrame, list[str]], DataFrame], block: int) -> DataFrame:
    """class_id and component_id of all members (class_id, cluster, n_shingles), with large clusters in blocks."""
    large = materialize(members.groupBy("cluster").agg(_blocks("n_shingles", block).alias("blocks")).where("blocks > 1"), "large")
    placed = materialize(
        members.join(large, "cluster", "left").fillna(1, "blocks")
        .withColumn("block", F.pmod(F.xxhash64("class_id"), "blocks").cast("int")).withColumn("label", F.col("class_id")),
        "placed",
    )
    rows = ["class_id", "cluster", "block", "label"]
    split = placed.where("blocks > 1")
    other_blocks = F.explode(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))).alias("block")
    shared = (
        split.where(F.col("block") < _SHARED).groupBy("cluster", "block", "blocks").agg(F.min("class_id").alias("class_id"))
        .select("class_id", "cluster", other_blocks, F.col("class_id").alias("label"))
    )
    first = materialize(confirm(placed.select(rows).union(shared), ["cluster", "block"]), "confirmed")
    if large.isEmpty():
        return first.select("class_id", "component_id")

    def merged(links: DataFrame) -> DataFrame:
        found = components(links.select(F.col("class_id").alias("a"), F.col("component_id").alias("b")))
        return split.drop("label").join(found, split["class_id"] == found["node"], "left").select(
            "class_id", "cluster", "n_shingles", "blocks", "block", F.coalesce("component", "class_id").alias("label")
        )

    links = first.join(large, "cluster", "left_semi")
    labelled = materialize(merged(links), "labelled")
    largest = (
        labelled.groupBy("cluster", "label").agg(F.count("*").alias("n"))
        .groupBy("cluster").agg(F.max_by("label", F.struct("n", "label")).alias("largest"))
    )
    strays = labelled.join(largest, "cluster").where("label != largest")
    parts = materialize(strays.groupBy("cluster").agg(_blocks("n_shingles", block).alias("parts")), "parts")
    strays = strays.join(parts, "cluster").select(
        "class_id", "cluster", other_blocks, "label",
        F.pmod(F.xxhash64("class_id", F.lit(1)), "parts").cast("int").alias("part"),
    )
    homes = labelled.join(parts, "cluster").select(*rows, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    second = materialize(confirm(homes.union(strays), ["cluster", "block", "part"]), "confirmed")
    whole = merged(links.union(second)).select("class_id", F.col("label").alias("component_id"))
    return first.join(large, "cluster", "left_anti").select("class_id", "component_id").union(whole)


# Bits of the filter that drops texts before their shuffle, and of one part of it.
FILTER_BITS = 1 << 26
_PART_BITS = 1 << 15


def _maybe_among(docs: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows of `docs` whose id may be among `ids`: all that are, and few others while the filter has room.

    The filter is a bitmap of hashed ids in parts of 4 kB, at most 8 MB in all, so it can be broadcast whatever the corpus.
    """
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)).cast("int")
    bit = F.pmod(place, F.lit(_PART_BITS)).cast("long")
    part = F.floor(place / _PART_BITS).cast("int").alias("part")
    parts = materialize(ids.select(part, bit.alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")), "filter")
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = docs.withColumns({"part": part, "_bit": F.pmod(bit, F.lit(8)).cast("int")}).join(F.broadcast(parts), "part")
    set_ = F.expr("shiftright(_byte, _bit) & 1") == 1
    return found.withColumn("_byte", byte).where(set_).select(docs.columns)


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text",
                    block: int = BLOCK) -> DataFrame:
    """Component of each document over links of at least `percent` shared shingles of `length` words.

    Returns doc_id, n_shingles and component_id, the smallest id that can be
    reached. NULL texts and texts without words are linked with nothing. A document without
    an id links nothing either, but gets the component of an equal one that has an id. One task
    confirms up to `block` shingles of a cluster; the result does not depend on it.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    sketches = materialize(
        docs.mapInArrow(
            lambda b: _sketches(length, b), "doc_id long, n_shingles long, mark_a long, mark_b long, bands array<long>"
        ), "sketches",
    )
    same = ["n_shingles", "mark_a", "mark_b"]
    classes = materialize(
        sketches.where("n_shingles > 0").groupBy(*same)
        .agg(F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "bands"))).alias("x"))
        .select(*same, F.col("x.doc_id").alias("class_id"), F.col("x.bands").alias("bands")), "classes",
    )
    banded = classes.select("class_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("class_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    clusters = components(banded.join(buckets, "band").select(F.col("class_id").alias("a"), F.col("first").alias("b")))
    members = clusters.join(classes, F.col("node") == F.col("class_id")).select("class_id", F.col("component").alias("cluster"), "n_shingles")

    def confirm(rows: DataFrame, key: list[str]) -> DataFrame:
        asked = _maybe_among(docs, "doc_id", rows.select(F.col("class_id").alias("doc_id")))
        texts = rows.join(asked, rows["class_id"] == asked["doc_id"]).select(*key, "label", "doc_id", "text")
        return texts.groupBy(*key).applyInArrow(
            lambda g: _confirmed(length, percent, g), "cluster long, class_id long, component_id long"
        )

    linked = _confirmed_clusters(members, confirm, block)
    found = classes.select(*same, "class_id").join(linked, "class_id", "left").select(
        *same, F.coalesce("component_id", "class_id").alias("component_id")
    )
    return sketches.drop("bands").join(found, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
