"""Removal of word passages that occur more than once in a corpus.

A passage is a window of consecutive words. Any two copies of a window share the
window's smallest word-group hash (its anchor), at different places.

1. Count-min prefilter: each block sketches how often its anchors occur, as
   counters addressed by hash bits. Merged counters can only overestimate.
2. Only windows whose anchor is estimated to occur twice are then grouped
   exactly, by a hash of all their words.

No window that repeats is lost, and most that do not are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revlens.llm import blocks
from revlens.llm.hashing import Sequence, covered, sliding_min, words


class _Windows:
    """The windows of a block's documents. Each begins at a word and ends in the same document."""

    def __init__(self, texts: list[bytes], length: int):
        starts, _, hashes = words(b"\n".join(texts))
        self.first = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))  # first word of each text
        self.size, self.length = len(starts), length
        group = max(1, length // 4)
        width = length - group + 1
        self._words = Sequence(hashes)
        groups = self._words.windows(group)
        anchors = sliding_min(groups, width)
        document = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.starts = np.flatnonzero(document[: len(anchors)] == document[length - 1 :]) if len(anchors) else np.empty(0, int)
        self.anchor = anchors[self.starts]
        # A word group counts where it is the anchor of a window around it.
        near = np.zeros(len(groups) + width - 1, np.uint64)
        near[self.starts + width - 1] = self.anchor
        self.groups = groups[(~sliding_min(~near, width) == groups)] if len(groups) else groups

    def hashes(self, chosen: np.ndarray) -> np.ndarray:
        at = self.starts[chosen]
        return self._words.spans(at, at + self.length)


def _chosen(windows: _Windows, repeated: np.ndarray) -> np.ndarray:
    """Windows whose anchor is estimated to occur more than once."""
    anchors = np.unique(windows.groups)
    return np.flatnonzero(repeated[np.searchsorted(anchors, windows.anchor)]) if len(anchors) else np.empty(0, int)


def _total(at: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return (np.bincount(at, numbers)[at] > 1).astype(np.int64)


def remove_repeated_words(docs: DataFrame, length: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every word covered by a window of `length` words that occurs anywhere else too.

    Returns doc_id, n_words, n_removed and kept: the remaining words with single
    spaces, as UTF-8 bytes. All copies of a passage go, the first one included.
    NULL and empty texts, and texts without words, have no words. Texts shorter
    than a window stay whole.
    """

    def anchors(_: np.ndarray, texts: list[bytes], __: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_Windows(texts, length).groups, return_counts=True)

    def candidates(_: np.ndarray, texts: list[bytes], repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        windows = _Windows(texts, length)
        return np.unique(windows.hashes(_chosen(windows, repeated)), return_counts=True)

    stored = blocks.write_blocks(docs, doc_id, text)
    estimated = blocks.ask(stored, anchors, _total, "estimated", key_bytes=4)
    exact = blocks.ask(estimated, candidates, _total, "exact", earlier="estimated")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, texts in blocks.each_block(batches):
            windows = _Windows(texts, length)
            chosen = _chosen(windows, blocks.answers(row, "estimated"))
            hashes = windows.hashes(chosen)
            keys, at = np.unique(hashes, return_inverse=True)
            again = blocks.answers(row, "exact")[at].astype(bool) if len(keys) else np.empty(0, bool)
            gone = covered(windows.starts[chosen[again]], length, windows.size)
            kept = [
                b" ".join(compress(t.split(), ~gone[a:b])) if gone[a:b].any() else b" ".join(t.split())
                for t, a, b in zip(texts, windows.first, windows.first[1:], strict=False)
            ]
            before = np.concatenate([[0], np.cumsum(gone)])[windows.first]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids), "n_words": pa.array(np.diff(windows.first)), "n_removed": pa.array(np.diff(before)),
                "kept": pa.array(kept, pa.binary()),
            })

    return blocks.with_missing_ids(exact.mapInArrow(removed, "doc_id long, n_words long, n_removed long, kept binary"))
