"""Fast exact tokenization of whole texts inside Spark tasks.

Byte-level BPE never merges across a change from a non-space character to a
space, so a text's ids are the joined ids of its space-led chunks. Words repeat
a lot, so each task encodes a chunk once with the `tokenizers` library and then
only looks it up by a 64-bit hash. The lookup table has a fixed size.
"""

from __future__ import annotations

import os
import re
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revlens.llm.hashing import Sequence
from revlens.llm.worker import kept

# A chunk without a line end or other space inside: it gives the same ids on a line of its own.
_WORD = re.compile(r" ?\S+")
_RUN_OF_SPACES = re.compile(r"\s\s")
_CHUNK_START = re.compile(r"(?<=\S)(?= )")
TABLE_CHUNKS = 1_200_000
TABLE_IDS = 6_000_000
STEP_LETTERS = 3_000_000


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON, read where the job starts and sent to the tasks (a few MB, whatever the corpus)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class ChunkEncoder:
    """Encodes batches of texts into one id array and the count of each text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        [self._line_end] = self._plain(["\n"])[0]
        # The table: hashes in ascending order, and where the ids of each chunk begin and how many it has. The empty chunk has hash 0.
        self._keys, self._starts, self._sizes = np.zeros(1, np.uint64), np.zeros(1, np.int32), np.zeros(1, np.int32)
        self._ids, self._used = np.empty(1 << 20, np.uint32), 0

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _fresh(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks in a row, and how many each has. Single words are encoded together, a line each."""
        word = np.fromiter(map(bool, map(_WORD.fullmatch, chunks)), bool, len(chunks))
        sizes = np.zeros(len(chunks), np.int64)
        words = np.flatnonzero(word)
        lines = np.array(self._plain(["\n".join([chunks[i] for i in words])])[0] if len(words) else [], np.uint32)
        ends = np.flatnonzero(np.append(lines, self._line_end) == self._line_end)
        sizes[words] = np.diff(ends, prepend=-1)[: len(words)] - 1
        others = np.flatnonzero(~word)
        rest = self._plain([chunks[i] for i in others])
        sizes[others] = [len(r) for r in rest]
        flat = np.empty(sizes.sum(), np.uint32)
        own = np.repeat(word, sizes)
        flat[own] = lines[lines != self._line_end]
        flat[~own] = np.fromiter(chain.from_iterable(rest), np.uint32)
        return flat, sizes

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has. A NULL text counts as empty."""
        ids, counts, held, size = [], [], [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > STEP_LETTERS:  # keeps the index arrays of one step small
                self._step(held, ids, counts)
                held, size = [], 0
        if held:
            self._step(held, ids, counts)
        return np.concatenate(ids) if ids else np.empty(0, np.uint32), np.concatenate([np.empty(0, np.int64), *counts])

    def _step(self, texts: list[str], ids: list[np.ndarray], counts: list[np.ndarray]) -> None:
        edge = next(c for c in map(chr, range(0xE000, 0x110000)) if not any(c in t for t in texts))
        # A line end with no other space beside it is a chunk of its own.
        marked = [
            edge.join(_CHUNK_START.split(t)) if _RUN_OF_SPACES.search(t)
            else t.replace(" ", edge + " ").replace("\n", edge + "\n" + edge) for t in texts
        ]
        split = pc.split_pattern(pa.array(marked, pa.string()), edge)
        chunks = split.flatten().dictionary_encode()
        names, at = chunks.dictionary, chunks.indices.to_numpy()
        keys = _hashes(names)
        place = np.searchsorted(self._keys, keys)
        place[place == len(self._keys)] = 0
        starts, lengths = self._starts[place].astype(np.int64), self._sizes[place].astype(np.int64)
        unknown = np.flatnonzero(self._keys[place] != keys)
        if len(unknown):
            flat, sizes = self._fresh(names.take(pa.array(unknown)).to_pylist())
            used = self._used
            if used + len(flat) > len(self._ids):
                self._ids = np.concatenate([self._ids[:used], np.empty(len(flat) + (1 << 19), np.uint32)])
            self._ids[used : used + len(flat)] = flat
            starts[unknown], lengths[unknown] = used + np.cumsum(sizes) - sizes, sizes
            # Frequent chunks come early, so a full table stays as it is. What follows it is written over by the next step.
            if len(self._keys) + len(unknown) <= TABLE_CHUNKS and used + len(flat) <= TABLE_IDS:
                new = unknown[np.argsort(keys[unknown])]
                into = np.searchsorted(self._keys, keys[new])
                self._keys = np.insert(self._keys, into, keys[new])
                self._starts = np.insert(self._starts, into, starts[new])
                self._sizes = np.insert(self._sizes, into, lengths[new])
                self._used += len(flat)
        starts, lengths = starts[at], lengths[at]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids.append(self._ids[np.repeat(starts - total[:-1], lengths) + np.arange(total[-1])])
        counts.append(np.diff(total[split.offsets.to_numpy()]))


def _hashes(names: pa.StringArray) -> np.ndarray:
    """A hash of each string."""
    _, offsets, data = names.buffers()
    ends = np.frombuffer(offsets, np.int32, len(names) + 1, 4 * names.offset)
    return Sequence(np.frombuffer(data or b"", np.uint8)[: ends[-1]]).spans(ends[:-1], ends[1:])


def encoder(definition: str) -> ChunkEncoder:
    """The Python worker's encoder; workers are reused, so later tasks find the table filled."""
    return kept(("encoder", zlib.crc32(definition.encode())), lambda: ChunkEncoder(definition))
