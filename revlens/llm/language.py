"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long, counted on
labelled documents and then frozen. A byte's code length in a language comes
from the longest context in which the language has seen it; every context that
has not seen it charges its escape probability first (method C: distinct
followers / (followers + distinct followers)). The language with the shortest
code for the whole text wins.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.worker import kept

UNKNOWN = "und"
_ORDER = 3
_PAD = b"\n" * _ORDER
_SLOTS = 1 << 21
_STEP_BYTES = 1 << 20


def _grams(texts: list[bytes], before: list[bytes] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte with its three predecessors as one number, and where each text starts and ends.

    `before` gives the three bytes ahead of each text, if it is part of a longer one.
    """
    parts = zip(before or [_PAD] * len(texts), texts, strict=True)
    data = np.frombuffer(b"".join(x for part in parts for x in part) + _PAD, np.uint8).astype(np.uint32)
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + _ORDER) - sizes - _ORDER
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:], starts, starts + sizes


def count_contexts(docs: DataFrame, per_language: int = 400) -> DataFrame:
    """Counts of four-byte strings per language: lang, gram, n.

    `docs` has doc_id, text and lang. The model needs a bounded sample only:
    about `per_language` documents of each language, chosen by a hash of the id.
    Rows without text or language teach nothing.
    """
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(sizes), "lang").where(share < per_language / F.col("count"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist())
            texts = np.array([t.encode() for t in batch.column("text").to_pylist()] + [None], object)[:-1]
            for lang in np.unique(langs):
                grams, starts, ends = _grams(list(texts[langs == lang]))
                inside = np.zeros(len(grams) + 1, np.int8)
                np.add.at(inside, starts, 1)
                np.add.at(inside, ends, -1)
                gram, n = np.unique(grams[np.cumsum(inside[:-1]) > 0], return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"lang": [str(lang)] * len(gram), "gram": pa.array(gram, pa.int64()), "n": pa.array(n, pa.int64())}
                )

    return sample.select("text", "lang").mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")
    )


@dataclass
class ContextTrees:
    """Frozen context trees of all languages, with a table of the code lengths asked for so far."""

    languages: list[str]
    grams: list[np.ndarray]  # per language, sorted
    counts: list[np.ndarray]
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def prepare(self) -> ContextTrees:
        self._trees = []
        for grams, counts in zip(self.grams, self.counts, strict=True):
            levels = []
            for order in range(_ORDER + 1):  # an order's strings are the last order + 1 bytes
                strings = grams & np.int64(256 ** (order + 1) - 1)
                keys, at = np.unique(strings, return_inverse=True)
                seen = np.bincount(at, counts)
                contexts, at = np.unique(keys >> 8, return_inverse=True)
                levels.append((keys, seen, contexts, np.bincount(at, seen), np.bincount(at).astype(float)))
            self._trees.append(levels)
        self._keys = np.full(_SLOTS, -1, np.int64)
        self._bits = np.zeros((_SLOTS, len(self.languages)), np.float32)
        return self

    def _code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits of each string's last byte after the bytes before it, in every language."""
        out = np.empty((len(grams), len(self.languages)), np.float32)
        for column, levels in enumerate(self._trees):
            bits, coded = np.zeros(len(grams)), np.zeros(len(grams), bool)
            for order in range(_ORDER, -1, -1):
                keys, seen, contexts, total, distinct = levels[order]
                strings = grams & np.int64(256 ** (order + 1) - 1)
                c = np.minimum(np.searchsorted(contexts, strings >> 8), len(contexts) - 1)
                k = np.minimum(np.searchsorted(keys, strings), len(keys) - 1)
                known = ~coded & (contexts[c] == strings >> 8)
                hit = known & (keys[k] == strings)
                all_codes = total[c] + distinct[c]
                bits += np.where(hit, np.log2(all_codes / seen[k]), np.where(known, np.log2(all_codes / distinct[c]), 0))
                coded |= hit
            out[:, column] = bits + np.where(coded, 0, 8)
        return out

    def measure(self, texts: list[bytes]) -> np.ndarray:
        """Code length in bits of each whole text in each language. Long texts go piece by piece."""
        pieces = [(i, at) for i, t in enumerate(texts) for at in range(0, len(t), _STEP_BYTES)]
        steps = np.cumsum([min(len(texts[i]) - at, _STEP_BYTES) for i, at in pieces]) // _STEP_BYTES
        total = np.zeros((len(texts), len(self.languages)))
        for step in np.unique(steps):
            part = pieces[np.searchsorted(steps, step) : np.searchsorted(steps, step, "right")]
            before = [texts[i][at - _ORDER : at] if at else _PAD for i, at in part]
            np.add.at(total, [i for i, _ in part], self._measure([texts[i][at : at + _STEP_BYTES] for i, at in part], before))
        return total

    def _measure(self, texts: list[bytes], before: list[bytes]) -> np.ndarray:
        grams, starts, ends = _grams(texts, before)
        grams = grams.astype(np.int64)
        slots = (grams * 0x9E3779B1 & 0xFFFFFFFF) >> 11
        fresh = np.unique(grams[self._keys[slots] != grams])
        if len(fresh):
            where = (fresh * 0x9E3779B1 & 0xFFFFFFFF) >> 11
            self._bits[where] = self._code_lengths(fresh)
            self._keys[where] = fresh
        bits = self._bits[slots]
        lost = np.flatnonzero(self._keys[slots] != grams)  # strings that share a slot
        if len(lost):
            strings, back = np.unique(grams[lost], return_inverse=True)
            bits[lost] = self._code_lengths(strings)[back]
        rows = np.repeat(np.arange(len(texts)), np.diff(np.append(starts, len(grams))))
        bits[np.arange(len(grams)) >= ends[rows]] = 0
        return np.add.reduceat(bits, starts, axis=0, dtype=np.float64)


def _steps(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """A batch in parts of a few megabytes of text, or of single texts that are longer."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0).to_numpy().astype(np.int64)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // (4 * _STEP_BYTES), prepend=-1))
    for at, end in zip(edges, [*edges[1:], len(sizes)], strict=True):
        yield batch.slice(at, end - at)


def learn(docs: DataFrame, per_language: int = 400) -> ContextTrees:
    """Fit the context trees on labelled documents (doc_id, text, lang). No labelled text gives no languages."""
    found: dict[str, list[tuple[int, int]]] = {}
    # At most the distinct strings of the bounded sample.
    for r in count_contexts(docs, per_language).collect():
        found.setdefault(r["lang"], []).append((r["gram"], r["n"]))
    tables = {lang: np.array(sorted(rows), np.int64) for lang, rows in sorted(found.items())}
    return ContextTrees(list(tables), [t[:, 0] for t in tables.values()], [t[:, 1] for t in tables.values()])


def identify(docs: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """Add lang_pred and score to `docs`, reading nothing but the whole text.

    score is the winner's share of the probability that the languages give the
    text together. NULL texts, texts without letters and a model without
    languages give `und` and 0. Existing columns of those two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    sent = docs.sparkSession.sparkContext.broadcast(trees)
    languages = np.array([*trees.languages, UNKNOWN])

    def judge(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        bits = kept(sent.value.name, sent.value.prepare).measure([(t or "").encode() for t in texts])
        best = bits.argmin(axis=1)
        share = 1 / np.exp2(np.clip(bits.min(axis=1, keepdims=True) - bits, -1000, 0)).sum(axis=1)
        unknown = np.array([not (t and regex.search(r"\p{L}", t)) for t in texts])
        return languages[np.where(unknown, -1, best)], np.where(unknown, 0.0, share)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _steps(whole, text)):
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            if len(languages) > 1:
                lang, score = judge(texts)
            else:
                lang, score = np.full(len(texts), UNKNOWN), np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang.tolist(), pa.string()), pa.array(score)],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predicted, f"{schema}, lang_pred string, score double")
