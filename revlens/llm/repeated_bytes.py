"""Removal of byte passages that an earlier document already has, with suffix arrays.

Sorting every suffix of a corpus would move each byte many times. But copies of a
passage contain the same smallest byte-group hash (their anchor), so suffixes need
sorting only among contexts that share an anchor:

1. Blocks of text ask which of their anchors other documents have, too.
2. A context is the stretch of text whose windows share one anchor. Equal contexts
   need no sorting: all but the one in the earliest document repeat as a whole.
3. The first copies of contexts that differ but share an anchor meet in one task.
   The windows of these are sorted by their bytes and compared with their neighbours.
   Equal ones form an interval, and all but the earliest document's are repeats.

An anchor with very many different contexts is split: each of its windows becomes a
context of its own, sent once per block, and meets only its copies.

The result is what to remove. Common-prefix lengths beyond a window, and groups of
maximal repeats with all their occurrences, are not produced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm import blocks
from revlens.llm.hashing import Sequence, covered, sliding_min
from revlens.session import materialize

MANY_CONTEXTS = 2_000
_SORT_BYTES = 2_000_000
_CONTEXTS = "key long, block long, item int, doc_id long, context binary"


def _least(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    out = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(out, at, values)
    return out


class _Contexts:
    """Stretches of a block's documents whose windows of `length` bytes share an anchor."""

    def __init__(self, ids: np.ndarray, texts: list[bytes], length: int):
        self.data, self.length = b"".join(texts), length
        self.sizes = np.array([len(t) for t in texts], np.int64)
        document = np.repeat(np.arange(len(texts), dtype=np.int32), self.sizes)
        self.bytes = Sequence(np.frombuffer(self.data, np.uint8))
        group = max(1, 2 * length // 5)
        anchors = sliding_min(self.bytes.windows(group), length - group + 1)
        starts = np.flatnonzero(document[: len(anchors)] == document[length - 1 :]) if len(anchors) else np.empty(0, int)
        anchors = anchors[starts]
        edge = np.ones(len(starts) + 1, bool)
        edge[1:-1] = (np.diff(starts) > 1) | (anchors[1:] != anchors[:-1])
        edge = np.flatnonzero(edge)
        self.first, self.last = starts[edge[:-1]], starts[edge[1:] - 1]
        self.anchor, self.doc = anchors[edge[:-1]], ids[document[self.first]]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct anchors, each with 2 if several of the block's documents have it, else 1."""
        keys, at = np.unique(self.anchor, return_inverse=True)
        return keys, 1 + (_least(at, self.doc, len(keys)) != -_least(at, -self.doc, len(keys)))

    def shared(self, elsewhere: np.ndarray) -> None:
        """Keep contexts whose anchor other documents have, too, and number the different ones by anchor."""
        if len(self.anchor):
            chosen = elsewhere[np.unique(self.anchor, return_inverse=True)[1]].astype(bool)
            self.first, self.last, self.anchor, self.doc = (x[chosen] for x in (self.first, self.last, self.anchor, self.doc))
        text = self.bytes.spans(self.first, self.last + self.length)
        keys, at, self.kind = np.unique(text, return_index=True, return_inverse=True)
        order = np.lexsort((keys, self.anchor[at]))
        self.keys, self.places = keys[order], self.anchor[at][order]
        self.kind = np.argsort(order)[self.kind] if len(order) else self.kind
        self.earliest = _least(self.kind, self.doc, len(order))

    def unsettled(self, said: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which contexts repeat as a whole, and which are first copies that must be compared."""
        said = said[self.kind] if len(self.kind) else np.empty(0, np.int64)
        whole = (said & 1 == 1) | (self.doc > self.earliest[self.kind])
        return whole, np.flatnonzero(~whole & (said > 1))

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all windows of some contexts, and the context of each."""
        count = self.last[chosen] - self.first[chosen] + 1
        owner = np.repeat(chosen, count)
        return np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + self.first[owner], owner

    def sent(self, said: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Key, start, stop and document of each piece of text that meets others."""
        _, open_ = self.unsettled(said)
        many = said[self.kind[open_]] >= 4 if len(open_) else np.empty(0, bool)
        few = open_[~many]
        few = few[np.unique(self.kind[few], return_index=True)[1]]
        starts, owner = self.windows(open_[many])
        hashes, docs = self.bytes.spans(starts, starts + self.length), self.doc[owner]
        order = np.lexsort((docs, hashes))
        order = order[np.diff(hashes[order], prepend=hashes[order][:1] + np.uint64(1)) != 0] if len(order) else order
        return (
            np.concatenate([self.anchor[few], hashes[order]]), np.concatenate([self.first[few], starts[order]]),
            np.concatenate([self.last[few], starts[order]]) + self.length, np.concatenate([self.doc[few], docs[order]]),
        )


def _common(at: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return (np.bincount(at, numbers)[at] > 1).astype(np.int64)


def _compared(many: int, at: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """1 if an earlier document has the same context; plus 2 (4 if many) if the anchor has other contexts."""
    docs, anchor = numbers.reshape(-1, 2).T
    _, anchor = np.unique(anchor, return_inverse=True)
    different = np.bincount(np.unique(anchor << 32 | at) >> 32)[anchor]
    return (_least(at, docs, at.max() + 1)[at] < docs) + 2 * (different > 1) + 2 * (different > many)


def repeated_suffixes(contexts: list[bytes], docs: np.ndarray, length: int) -> np.ndarray:
    """For every window start of all contexts in a row: does an earlier document have the window?

    Builds the suffix array of the contexts' windows, finds neighbours whose common
    prefix spans a window, and takes the earliest document of each such interval.
    """
    sizes = np.array([len(c) for c in contexts]) - length + 1
    data = np.frombuffer(b"".join(contexts), np.uint8)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(owner)) + owner * (length - 1)
    width = -(-length // 8)
    suffixes = np.zeros((len(starts), 8 * width), np.uint8)
    suffixes[:, :length] = np.lib.stride_tricks.sliding_window_view(data, length)[starts]
    columns = suffixes.view(">u8").astype(np.uint64).T
    order = np.lexsort(columns[::-1])
    joined = np.ones(len(order), bool)  # the common prefix with the suffix before is shorter than a window
    joined[1:] = (columns[:, order[1:]] != columns[:, order[:-1]]).any(axis=0)
    interval = np.cumsum(joined) - 1
    earliest = np.minimum.reduceat(docs[owner[order]], np.flatnonzero(joined))
    found = np.empty(len(order), bool)
    found[order] = docs[owner[order]] > earliest[interval]
    return found


def _meet(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of contexts that arrive in key order, a few whole keys at a time."""
    held: list[pa.RecordBatch] = []

    def solved(rows: pa.Table) -> pa.RecordBatch:
        contexts = rows["context"].to_pylist()
        found = repeated_suffixes(contexts, rows["doc_id"].to_numpy(), length)
        ends = np.cumsum([len(c) - length + 1 for c in contexts])
        parts = [np.packbits(p).tobytes() if p.any() else None for p in np.split(found, ends[:-1])]
        out = pa.table({"block": rows["block"], "item": rows["item"], "windows": pa.array(parts, pa.binary())})
        out = out.filter(pc.is_valid(out["windows"])).combine_chunks()
        return pa.RecordBatch.from_arrays([c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in out.columns], names=out.column_names)

    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > _SORT_BYTES:
            rows = pa.Table.from_batches(held)
            keys = rows["key"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if whole:
                yield solved(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
    if held and sum(b.num_rows for b in held):
        yield solved(pa.Table.from_batches(held))


def remove_repeated_bytes(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text",
                          many: int = MANY_CONTEXTS) -> DataFrame:
    """Drop every byte covered by a string of `length` bytes that also starts in a document with a smaller id.

    Returns doc_id, n_bytes, n_removed, spans (start and stop of each removed run)
    and kept, the remaining bytes. NULL texts count as empty; texts shorter than
    `length` stay whole. Copies inside one document do not count. Documents without
    an id come before all others and lose nothing. Anchors with over
    `many` different contexts are split; the result is the same for any number.
    """

    def anchors(ids: np.ndarray, texts: list[bytes], _: np.ndarray) -> tuple[np.ndarray, ...]:
        return _Contexts(ids, texts, length).anchors()

    def contexts(ids: np.ndarray, texts: list[bytes], elsewhere: np.ndarray) -> tuple[np.ndarray, ...]:
        found = _Contexts(ids, texts, length)
        found.shared(elsewhere)
        low = (found.places & np.uint64(0xFFFFFFFF)).astype(np.int64)
        return found.keys, np.stack([found.earliest, low], axis=1), found.places

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, texts in blocks.each_block(batches):
            found = _Contexts(ids, texts, length)
            found.shared(blocks.answers(row, "elsewhere"))
            key, start, stop, doc = found.sent(blocks.answers(row, "compared"))
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(key.view(np.int64)), "block": pa.array([row["block"].as_py()] * len(key), pa.int64()),
                "item": pa.array(np.arange(len(key)), pa.int32()), "doc_id": pa.array(doc),
                "context": pa.array([found.data[a:b] for a, b in zip(start.tolist(), stop.tolist(), strict=True)], pa.binary()),
            })

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, texts in blocks.each_block(batches):
            found = _Contexts(ids, texts, length)
            found.shared(blocks.answers(row, "elsewhere"))
            said = blocks.answers(row, "compared")
            whole, open_ = found.unsettled(said)
            starts, owner = found.windows(open_)
            hashes, at = np.unique(found.bytes.spans(starts, starts + length), return_inverse=True)
            earliest = _least(at, found.doc[owner], len(hashes))  # in this block
            again = np.zeros(len(hashes), bool)
            _, begin, stop, doc = found.sent(said)
            for item in row["items"].as_py() or []:
                k = item["item"]
                bits = np.unpackbits(np.frombuffer(item["windows"], np.uint8))[: stop[k] - begin[k] - length + 1]
                hit = np.flatnonzero(bits) + begin[k]
                hit = np.searchsorted(hashes, found.bytes.spans(hit, hit + length))
                again[hit[earliest[hit] == doc[k]]] = True
            repeated = again[at] | (found.doc[owner] > earliest[at])
            all_starts = np.concatenate([found.windows(np.flatnonzero(whole))[0], starts[repeated]])
            yield _cut(ids, found, covered(all_starts, length, len(found.data)))

    stored = blocks.write_blocks(docs, doc_id, text, size=3_000_000)
    known = blocks.ask(stored, anchors, _common, "elsewhere", key_bytes=4)
    known = blocks.ask(known, contexts, partial(_compared, many), "compared", earlier="elsewhere")
    met = known.mapInArrow(sent, _CONTEXTS).repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda b: _meet(length, b), "block long, item int, windows binary"
    )
    # At most the contexts of one block in each list.
    items = materialize(met.groupBy("block").agg(F.collect_list(F.struct("item", "windows")).alias("items")), "repeats")
    return blocks.with_missing_ids(known.join(items, "block", "left").mapInArrow(
        removed, "doc_id long, n_bytes long, n_removed long, spans array<struct<start:long,stop:long>>, kept binary"
    ))


def _cut(ids: np.ndarray, found: _Contexts, gone: np.ndarray) -> pa.RecordBatch:
    ends = np.cumsum(found.sizes)
    data, kept, spans, total = np.frombuffer(found.data, np.uint8), [], [], []
    for a, b in zip((ends - found.sizes).tolist(), ends.tolist(), strict=True):
        mask = gone[a:b]
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist() if mask.any() else []
        spans.append([{"start": x, "stop": y} for x, y in zip(edges[::2], edges[1::2], strict=True)])
        kept.append(data[a:b][~mask].tobytes() if edges else found.data[a:b])
        total.append(int(mask.sum()) if edges else 0)
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(ids), "n_bytes": pa.array(found.sizes), "n_removed": pa.array(total, pa.int64()),
        "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        "kept": pa.array(kept, pa.binary()),
    })
