"""Detection of benchmark questions in documents, also with changed numbers, units or names.

Texts become templates: numbers, units and names turn into typed placeholders,
other words are lower-cased without outer punctuation. Windows of template words
are joined by hash with those of the benchmark. Matches of a document and item are
grouped by alignment, the distance between their places in both, so that each copy
of a question is judged by itself. What stood in the placeholders must map
consistently within a copy: one benchmark value always to the same document value.
That keeps re-parameterised questions and drops chance matches.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.hashing import Sequence, words

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds "
    "ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degree degrees meter meters metre metres km/h mph"
).split()
# Bits of a template hash that address the filter, so it has a fixed size whatever the benchmark.
_FILTER_BITS = 22
_STEP_BYTES = 1 << 20
_NUMBER, _UNIT, _NAME = (np.uint64(k) for k in (1, 2, 3))


def _hash_words(text: str) -> np.ndarray:
    return words(text.encode())[2]


def _templates(texts: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Template windows of all texts: text number, hash, words that are no placeholder, first word in all texts and in its own, and all slots and values."""
    raw = b"\n".join(texts)
    data = np.frombuffer(raw + b" ", np.uint8)
    starts, stops, _ = words(raw)
    ends_sentence = np.isin(data[stops - 1], np.frombuffer(b".?!:", np.uint8)) | (data[stops] == 10)
    first = np.concatenate([[True], ends_sentence[:-1]])[: len(starts)]
    upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    lower = np.where(upper, data + 32, data).astype(np.uint8)
    inner = digit | ((lower >= 97) & (lower <= 122)) | (data >= 128)
    for _ in range(4):  # outer punctuation
        starts = np.where((starts < stops) & ~inner[starts], starts + 1, starts)
        stops = np.where((stops > starts) & ~inner[stops - 1], stops - 1, stops)
    filled = stops > starts
    starts, stops, first = starts[filled], stops[filled], first[filled]
    value = Sequence(lower).spans(starts, stops)
    known = np.sort(np.concatenate([_hash_words(u) for u in UNITS]))
    unit = known[np.minimum(np.searchsorted(known, value), len(known) - 1)] == value
    name = upper[starts] & ~upper[np.minimum(starts + 1, len(data) - 1)] & (stops - starts > 1) & ~first
    kind = np.select([digit[starts], unit, name], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    document = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    at = np.flatnonzero(document[: max(0, len(starts) - width + 1)] == document[width - 1 :])
    plain = np.concatenate([[0], np.cumsum(kind == 0)])
    template = Sequence(np.where(kind > 0, kind, value)).spans(at, at + width)
    return document[at], template, plain[at + width] - plain[at], at, at - np.searchsorted(document, document[at]), kind, value


def _windows(width: int, literal: int, cells: np.ndarray | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch.column(1).to_pylist()]
        cuts = np.flatnonzero(np.diff(np.cumsum([len(t) for t in texts]) // _STEP_BYTES)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(texts)], strict=True):
            if hi == lo:
                continue
            document, template, plain, at, place, kind, value = _templates(texts[lo:hi], width)
            good = plain >= literal
            if cells is not None:
                good &= cells[(template >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)]
            good = np.flatnonzero(good)
            slots = [value[a : a + width][kind[a : a + width] > 0].view(np.int64) for a in at[good]]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0)[lo:hi].take(pa.array(document[good], pa.int64())),
                "template": pa.array(template[good].view(np.int64)), "place": pa.array(place[good], pa.int64()), "slots": pa.array(slots, pa.list_(pa.int64())),
            })


def _mapped(mapping: dict[int, int], matches: list[dict]) -> dict[int, int] | None:
    """The mapping of item values to document values with those of more matches, or None if they contradict it."""
    mapping = dict(mapping)
    for m in matches:
        for ours, theirs in zip(m["slots"], m["doc_slots"], strict=True):
            if mapping.setdefault(ours, theirs) != theirs:
                return None
    return mapping


def _best_copy(matches: list[dict], least: float) -> tuple[bool, int] | None:
    """Whether the best copy of an item has the item's own values, and how many distinct windows; None without a copy.

    If all matches agree they count as one copy, however far apart. Otherwise a copy
    is one alignment, and goes on in the nearest others, as words put in or left
    out move the rest, where these add windows that agree with it.
    """
    copies = []

    def note(mapping: dict[int, int], templates: set[int]) -> None:
        if len(templates) >= least:
            copies.append((all(a == b for a, b in mapping.items()), len(templates)))

    if (mapping := _mapped({}, matches)) is not None:
        note(mapping, {m["template"] for m in matches})
        return max(copies, default=None)
    aligned = defaultdict(list)
    for m in matches:
        aligned[m["doc_place"] - m["place"]].append(m)
    shifts, reach = sorted(aligned), max(m["place"] for m in matches) + 1
    for shift in shifts:
        if (mapping := _mapped({}, aligned[shift])) is None:
            continue
        taken = {m["place"]: m["template"] for m in aligned[shift]}
        note(mapping, set(taken.values()))
        near = shifts[bisect_left(shifts, shift - reach) : bisect_right(shifts, shift + reach)]
        for other in sorted(near, key=lambda s: abs(s - shift)):
            fresh = [m for m in aligned[other] if m["place"] not in taken]
            if fresh and (more := _mapped(mapping, fresh)) is not None:
                mapping = more
                taken |= {m["place"]: m["template"] for m in fresh}
                note(mapping, set(taken.values()))
    return max(copies, default=None)


def _judged(share: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, item, of, matches in zip(*batch.columns, strict=True):
            if (best := _best_copy(matches.as_py(), share * of.as_py())) is not None:
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([doc.as_py()], pa.int64()), "item_id": pa.array([item.as_py()], pa.int64()),
                    "share": pa.array([best[1] / of.as_py()]), "same_values": pa.array([best[0]]),
                })


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 8, literal: int = 5, share: float = 0.3) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, share and same_values.

    `docs` has doc_id and text, `benchmark` item_id and text. A window has `width`
    template words, at least `literal` of them no placeholder. An item counts as
    found when a copy of it in the document has at least `share` of its distinct
    windows and its slots map consistently. A document with several copies gets the
    share of the best, a plain one first; same_values tells a plain copy from a changed one.
    NULL and empty texts, and texts shorter than a window, match nothing.
    """
    schema = "id long, template long, place long, slots array<long>"
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        lambda b: _windows(width, literal, None, b), schema
    ).distinct()
    sizes = items.groupBy("id").agg(F.count_distinct("template").alias("of"))
    cells = np.zeros(1 << _FILTER_BITS, bool)
    for row in items.select(F.shiftrightunsigned("template", 64 - _FILTER_BITS).alias("cell")).distinct().toLocalIterator():
        cells[row["cell"]] = True
    sent = docs.sparkSession.sparkContext.broadcast(np.packbits(cells))
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        lambda b: _windows(width, literal, np.unpackbits(sent.value).astype(bool), b), schema
    )
    pairs = found.select(
        F.col("id").alias("doc_id"), "template", F.col("place").alias("doc_place"), F.col("slots").alias("doc_slots")
    ).join(items.withColumnRenamed("id", "item_id"), "template")
    # At most the windows of one document that one item has too.
    matches = F.collect_list(F.struct("template", "place", "slots", "doc_place", "doc_slots")).alias("matches")
    enough = pairs.groupBy("doc_id", "item_id").agg(matches).join(sizes.withColumnRenamed("id", "item_id"), "item_id").where(
        F.size(F.array_distinct("matches.template")) >= share * F.col("of")
    )
    return enough.select("doc_id", "item_id", "of", "matches").mapInArrow(
        lambda b: _judged(share, b), "doc_id long, item_id long, share double, same_values boolean"
    )
