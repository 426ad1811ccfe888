"""Log-probability of whole texts by online logistic mixing of context predictors.

Tokens are lower-cased words and one end per document. All words form one binary tree,
in which frequent words stand near the root. A token is coded as the branches taken on
the way to its word, so these decide the whole word. Each branch is predicted from

    order 0   the share of training tokens on each side
    order 1   branches taken there after the previous word
    order 2   branches taken there after the two previous words

and mixed in the logistic domain with weights chosen by a gate (how often the
order-2 context was seen there). With order 0 alone the result is the unigram score,
but words with more than 31 training tokens count as the mean of those with about as many (within 6 %).

Counts come from the training documents. Each block of texts gets those of its own
contexts, so every context keeps its own counts however large the corpus. The weights start
alike in every document and are refined on the part of it already scored, after
64, 128, 256, ... tokens, so a score depends on no other document of the run.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revlens.llm import blocks
from revlens.llm.hashing import mix, words
from revlens.llm.worker import giving_back

_END = np.uint64(0x5851F42D4C957F2D)
# A context is known by the upper 40 bits of its hash; the others number the words of a block.
_CONTEXT = np.uint64(0xFFFF_FFFF_FF00_0000)
_CODE_BITS = 62
_TOKENS_AT_ONCE = 50_000
_BYTES_AT_ONCE = 60_000
_ENTRIES_AT_ONCE = 100_000
_SMOOTH = 0.1
_RATE = 0.3


def _training(ids: np.ndarray, folds: int) -> np.ndarray:
    return np.array([zlib.crc32(str(i).encode()) % folds != 0 for i in ids.tolist()], bool)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts in a row, each text closed by an end, and where each text begins."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    edges = [0, *np.flatnonzero(np.diff(ends // _BYTES_AT_ONCE)) + 1, len(texts)]
    hashes, counts = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for low, high in zip(edges, edges[1:], strict=False):
        part = texts[low:high]
        starts, _, found = words(b"\n".join(part), lower=True)
        first = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in part]))
        hashes.append(np.insert(found, first, _END))
        counts.append(np.diff(first, prepend=0) + 1)
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def _grade(count: np.ndarray) -> np.ndarray:
    """Counts up to 31 as they are, larger ones in 16 steps for each doubling."""
    halved = np.maximum(np.frexp(count.astype(float))[1] - 5, 0)
    return (count >> halved) + 16 * halved


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every run."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _ranked(at: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Training count of each word, and its place among the words of its grade in the shard."""
    count = np.bincount(at, numbers).astype(np.int64)
    grade = _grade(count)
    order, sizes = np.argsort(grade, kind="stable"), np.bincount(grade)
    place = np.empty(len(count), np.int64)
    place[order] = _spread(np.zeros(len(sizes), np.int64), sizes)
    return np.stack([count, np.where(count > 0, place, 0)], axis=1)[at]


def _grades(keys: np.ndarray, said: np.ndarray) -> np.ndarray:
    """The shard's first key, grade, words and training tokens of each grade in a shard."""
    grade = _grade(said[:, 0])
    n, v = np.bincount(grade, said[:, 0]).astype(np.int64), np.bincount(grade)
    found = np.flatnonzero(n)
    return np.stack([np.full(len(found), keys[0] >> np.uint64(32)).astype(np.int64), found, v[found], n[found]], axis=1).ravel()


def _shared(code: np.ndarray, new: np.ndarray) -> np.ndarray:
    """How many branches each word's way shares with that of the word before; -1 where `new`."""
    shared = (_CODE_BITS - np.frexp((code ^ np.roll(code, 1)).astype(float))[1]).astype(np.int8)
    shared[new] = -1
    return shared


def _exits(reached: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words in the order of contexts and codes: a bitmap of the branches where others left the way, how many left there, and whose way it was."""
    ways, left_at, left = np.zeros(len(reached), np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    there, passed, depth = np.arange(len(reached)), None, 0
    while len(there):
        starts = np.flatnonzero(shared[there] < depth)
        sizes = np.diff(starts, append=len(there))
        now = np.repeat(np.add.reduceat(reached[there], starts), sizes)
        if passed is not None:
            some = np.flatnonzero(passed > now)
            ways[there[some]] |= 1 << (depth - 1)
            left_at.append(there[some])
            left.append((passed - now)[some])
        several = np.repeat(sizes > 1, sizes)
        there, passed, depth = there[several], now[several], depth + 1
    owner = np.concatenate(left_at)
    order = np.argsort(owner, kind="stable")
    return ways, np.concatenate(left)[order], owner[order]


def _branched(context: np.ndarray, numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What training tokens did after a context on the way to a word.

    `numbers` has a count and a word's code for each entry; entries of a block, which begin at `first`, are in the order of
    contexts and codes. Returns for each entry how many tokens followed the context and a bitmap of the branches where others
    left the way, then how many such branches each entry has and how many left there. What an entry shares with the
    one before, in the same context and block, is left out: `Followed` finds it there.
    """
    count, code = numbers.reshape(-1, 2).T
    new = np.diff(context, prepend=-1) != 0
    new[first[first < len(new)]] = True
    known = _shared(code, new)
    total = np.where(new, np.bincount(context, count).astype(np.int64)[context], 0)
    order = np.lexsort((code, context))
    edges = np.searchsorted(context[order], np.arange(context.max() + 2))
    ways, sizes, left, at = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64), [], []
    low = 0
    while low < len(edges) - 1:  # whole contexts, about so many entries at once
        high = max(low + 1, int(np.searchsorted(edges, edges[low] + _ENTRIES_AT_ONCE, "right")) - 1)
        part = order[edges[low] : edges[high]]
        begins = np.diff(context[part], prepend=-1) != 0
        differs = begins | (np.diff(code[part], prepend=-1) != 0)
        words = np.flatnonzero(differs)
        bits, gone, owner = _exits(np.add.reduceat(count[part], words), _shared(code[part][words], begins[words]))
        has = np.bincount(owner, minlength=len(words))
        mine = np.cumsum(differs) - 1
        some = np.flatnonzero(bits[mine])
        part, mine = part[some], mine[some]
        # Branches up to the one where the way parts from that of the entry before are known from there.
        fresh = bits[mine] & -(np.int64(2) << known[part].astype(np.int64))
        fresh = np.where(known[part] < 0, bits[mine], fresh)
        n = np.bitwise_count(fresh).astype(np.int64)
        ways[part], sizes[part] = fresh, n
        left.append(gone[_spread(np.cumsum(has)[mine] - n, n)])
        at.append(np.repeat(part, n).astype(np.int32))
        low = high
    return np.stack([total, ways], axis=1), sizes, np.concatenate(left)[np.argsort(np.concatenate(at), kind="stable")]


@dataclass
class Model:
    """The tree of all words, given by how many words and tokens each grade has.

    Words are ordered by grade, then by hash. The unknown word comes first. A node is a range
    of words and splits where both sides have about as many tokens.
    """

    tokens: int
    distinct: int
    shards: np.ndarray  # first key of each
    parts: np.ndarray  # shard and grade in one number, ascending
    begins: np.ndarray  # place of a part's first word
    first: np.ndarray  # place of a grade's first word, and the end
    below: np.ndarray  # smoothed tokens of all grades before
    each: np.ndarray  # smoothed tokens of one word

    @classmethod
    def of(cls, found: np.ndarray) -> Model:
        """`found` has first key, grade, words and tokens of each grade in each shard."""
        key, grade, v, n = found[np.lexsort((found[:, 0], found[:, 1]))].T
        shards, shard = np.unique(key, return_inverse=True)
        parts, begins = shard << 10 | grade, 1 + np.cumsum(v) - v
        order = np.argsort(parts)
        starts = np.flatnonzero(np.diff(grade, prepend=-1))
        v_all = np.append(1, np.add.reduceat(v, starts) if len(v) else v)
        n_all = np.append(0, np.add.reduceat(n, starts) if len(n) else n) + _SMOOTH * v_all
        return cls(int(n.sum()), int(v.sum()), shards, parts[order], begins[order],
                   np.append(0, np.cumsum(v_all)), np.cumsum(n_all) - n_all, n_all / v_all)

    def places(self, keys: np.ndarray, count: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where words stand among all, from their place within shard and grade."""
        out, known = np.zeros(len(keys), np.int64), count > 0
        shard = np.searchsorted(self.shards, (keys[known] >> np.uint64(32)).astype(np.int64), "right") - 1
        out[known] = self.begins[np.searchsorted(self.parts, shard << 10 | _grade(count[known]))] + place[known]
        return out

    def _before(self, place: np.ndarray) -> np.ndarray:
        grade = np.searchsorted(self.first[:-1], place, "right") - 1
        return self.below[grade] + (place - self.first[grade]) * self.each[grade]

    def _split(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where nodes split, and the share of the right side."""
        a, b = self._before(low), self._before(high)
        half = (a + b) / 2
        grade = np.searchsorted(self.below, half, "right") - 1
        middle = self.first[grade] + np.ceil((half - self.below[grade]) / self.each[grade] - 0.5).astype(np.int64)
        middle = np.clip(middle, low + 1, high - 1)
        return middle, (b - self._before(middle)) / (b - a)

    def ways(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Code and length of the way to each word, and at each depth the share of the side taken."""
        low, high = np.zeros(len(places), np.int64), np.full(len(places), self.first[-1])
        grade = np.searchsorted(self.first, places, "right") - 1
        begin, end = self.first[grade], self.first[grade + 1]
        code, length, side = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64), []
        there, depth = np.flatnonzero(high - low > 1), 0
        while len(there):
            a, b = low[there], high[there]
            middle = (a + b) >> 1
            right = (b - middle) / (b - a)
            mixed = np.flatnonzero((a < begin[there]) | (b > end[there]))
            middle[mixed], right[mixed] = self._split(a[mixed], b[mixed])
            taken = places[there] >= middle
            code[there] |= taken.astype(np.int64) << (_CODE_BITS - 1 - depth)
            low[there], high[there] = np.where(taken, middle, a), np.where(taken, b, middle)
            length[there] += 1
            side.append(np.full(len(places), 0.5))
            side[-1][there] = np.where(taken, right, 1 - right)
            there, depth = there[high[there] - low[there] > 1], depth + 1
        return code, length, side


@dataclass
class Coded:
    """The tokens of a block as words of the tree."""

    first: np.ndarray  # where each document begins
    count: np.ndarray  # of each token, in training
    word: np.ndarray  # each token's word; words are numbered as in the tree
    code: np.ndarray  # of each word, as `length`
    length: np.ndarray
    side: list[np.ndarray]  # at each depth, the share of the side that each word takes

    @classmethod
    def of(cls, model: Model, texts: list[bytes], said: np.ndarray) -> tuple[Coded, np.ndarray]:
        """The block's tokens, and for order 1 and 2 the context before each with the word that follows."""
        tokens, first = _tokens(texts)
        keys, at = np.unique(tokens, return_inverse=True)
        count, place = said.reshape(-1, 2).T
        places, word = np.unique(model.places(keys, count, place), return_inverse=True)
        coded = cls(first, count[at], word[at], *model.ways(places))
        known = np.where(coded.count > 0, tokens, np.uint64(0))
        inside = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
        context, found = np.zeros(len(tokens), np.uint64), []
        for order in (1, 2):
            before = np.where(inside >= order, np.roll(known, order), np.uint64(0))
            context = (context + before) * np.uint64(0x9E3779B97F4A7C15)
            found.append(mix(context + np.uint64(order)) & _CONTEXT | coded.word.astype(np.uint64))
        return coded, np.stack(found)


@dataclass
class Followed:
    """What the contexts of a block's tokens say about every branch, by depth.

    Entries stand in the order of falling way lengths, so those with a branch at some depth come first.
    """

    entries: np.ndarray  # the entry of each order and token
    inputs: list[np.ndarray]  # at each depth, log odds of the branch taken beyond those of order 0
    gates: list[np.ndarray]  # at each depth, how often the context was seen there: 0, 1 or 2

    @classmethod
    def of(cls, coded: Coded, found: np.ndarray, seen: np.ndarray, left: np.ndarray) -> Followed:
        """`seen` and `left` are the answers of `_branched` about the distinct values of each order in `found`."""
        (one, at), (two, at_two) = (np.unique(f, return_inverse=True) for f in found)
        keys, at = np.concatenate([one, two]), np.stack([at, at_two + len(one)])
        word = (keys & ~_CONTEXT).astype(np.int32)
        total, ways = seen.reshape(-1, 2).T
        length = coded.length.astype(np.int8)[word]
        new = np.diff(keys & _CONTEXT, prepend=~np.uint64(0)) != 0
        new[len(one) : len(one) + 1] = True
        place = np.empty(len(keys), np.int32)
        place[np.argsort(-length, kind="stable")] = np.arange(len(keys), dtype=np.int32)
        sizes = len(keys) - np.cumsum(np.bincount(length, minlength=1))[:-1]
        # One place more takes what is said about ways that have ended.
        inputs, gates = [np.empty(n + 1) for n in sizes], [np.empty(n + 1, np.int8) for n in sizes]
        begins, used = np.flatnonzero(new), 0
        cuts = begins[np.flatnonzero(np.diff(begins // _ENTRIES_AT_ONCE, prepend=-1))]
        for low, high in zip(cuts, np.append(cuts[1:], len(keys)), strict=True):  # whole contexts
            part = slice(low, high)
            here = total[part][new[part]][np.cumsum(new[part]) - 1]
            exits, code = np.bitwise_count(ways[part]).astype(np.int64), coded.code[word[part]]
            columns = [length[part], _shared(code, new[part]), code, word[part], place[part], ways[part], used + np.cumsum(exits) - exits, here]
            used += int(exits.sum())
            for depth in range(int(length[part].max())):
                more = np.flatnonzero(columns[0] > depth)
                if len(more) < 0.8 * len(columns[0]):
                    columns = [c.take(more) for c in columns]
                _, shared, way, follower, slot, bits, at_exit, here = columns
                leads = shared < depth
                first, others = np.flatnonzero(leads), np.flatnonzero(~leads)
                some = first[np.flatnonzero(bits[first] >> depth & 1)]
                parted = np.zeros(len(here), np.int64)
                parted[some] = left[at_exit[some]]
                at_exit[some] += 1
                same = here - parted
                if len(others):
                    # The first entry of a node says how many parted from its way there. Others may have gone with those.
                    leader = first[np.cumsum(leads)[others] - 1]
                    away = (way[others] ^ way[leader]) >> (_CODE_BITS - 1 - depth) & 1
                    same[others] = same[leader] + away * (2 * parted[leader] - here[leader])
                share = coded.side[depth][follower]
                rest, slot = 1 - share, np.minimum(slot, sizes[depth])
                inputs[depth][slot] = np.log((same + 2 * share) * rest / ((here - same + 2 * rest) * share))
                gates[depth][slot] = (here >= 3).view(np.int8) + (here >= 15).view(np.int8)
                columns[-1] = same
        return cls(place[at], inputs, gates)


def _mixed(coded: Coded, followed: Followed) -> np.ndarray:
    """Natural-log probability of each document."""
    first, sizes, documents = coded.first, np.diff(coded.first), len(coded.first) - 1
    flat = [np.log(s / (1 - s)) for s in coded.side]
    weights = np.tile(np.array([1.0, 0.2, 0.2])[:, None], (1, documents * 3))
    total, low, high = np.zeros(documents), 0, 64
    while low < sizes.max(initial=0):
        gradient, used = np.zeros((3, documents * 3)), np.zeros(documents * 3)
        # Only documents that go on need new weights.
        for learns, alive in ((False, np.flatnonzero((sizes > low) & (sizes <= high))), (True, np.flatnonzero(sizes > high))):
            count = np.minimum(sizes[alive], high) - low
            owners, tokens = np.repeat(alive, count), _spread(first[alive] + low, count)
            for at in range(0, len(owners), _TOKENS_AT_ONCE):
                token, owner = tokens[at : at + _TOKENS_AT_ONCE], owners[at : at + _TOKENS_AT_ONCE]
                length = coded.length[coded.word[token]]
                order = np.argsort(-length.astype(np.int8), kind="stable")
                token, owner = token[order], owner[order]
                word, (one, two) = coded.word[token], followed.entries[:, token].astype(np.int64)
                ends = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
                sums = np.zeros(len(token))
                for depth, n in enumerate(ends.tolist()):
                    which = owner[:n] * 3 + followed.gates[depth][two[:n]]
                    inputs = flat[depth][word[:n]], followed.inputs[depth][one[:n]], followed.inputs[depth][two[:n]]
                    logit = sum(w[which] * x for w, x in zip(weights, inputs, strict=True))
                    odds = np.exp(-np.clip(logit, -30, 30))
                    sums[:n] -= np.log1p(odds)
                    if learns:
                        miss = odds / (1 + odds)
                        for k in range(3):
                            gradient[k] += np.bincount(which, miss * inputs[k], documents * 3)
                        used += np.bincount(which, minlength=documents * 3)
                total += np.bincount(owner, sums, documents)
        weights += _RATE * gradient / np.maximum(used, 64)
        low, high = high, high + min(high, 16_384)
    return total


def learn_and_score(docs: DataFrame, folds: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document with a model of those whose id checksum is not 0 modulo `folds`.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (unigram),
    score (mixed model), both log10 of the text's probability, and bits_per_byte.
    NULL and empty texts consist of one end. Without training documents every
    token is unknown and has probability 1 in the unigram model.
    """

    def counted(ids: np.ndarray, texts: list[bytes], _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tokens, first = _tokens(texts)
        keys, at = np.unique(tokens, return_inverse=True)
        return keys, np.bincount(at, np.repeat(_training(ids, folds), np.diff(first)), len(keys)).astype(np.int64)

    def followers(order: int, ids: np.ndarray, texts: list[bytes], said: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Contexts of an order, once for each word that follows in the block, with its training count and code."""
        coded, found = Coded.of(sent.value, texts, said)
        coded.side = []
        keys, at = np.unique(found[order - 1], return_inverse=True)
        count = np.bincount(at, np.repeat(_training(ids, folds), np.diff(coded.first)), len(keys))
        return keys & _CONTEXT, np.stack([count.astype(np.int64), coded.code[(keys & ~_CONTEXT).astype(np.int64)]], axis=1)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = blocks.answers({"total": batch.column(0)[i]}, "total").reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["key", "grade", "v", "n"])

    stored = blocks.write_blocks(docs, doc_id, text)
    asked = blocks.ask(stored, counted, _ranked, "counts", squeeze=True, total=_grades)
    # At most a few hundred rows for each shard, whatever the number of words.
    grades = asked.select("counts_total").mapInArrow(totals, "key long, grade long, v long, n long").toArrow()
    found = np.stack([c.to_numpy() for c in grades.columns], axis=1)
    sent = docs.sparkSession.sparkContext.broadcast(Model.of(found))
    asked = asked.drop("counts_total")
    # One order after the other, so that the questions of both are never on disk together.
    one, two = (
        blocks.ask(asked, partial(followers, order), _branched, name, earlier="counts", squeeze=True, gathered=False, more=True)
        for order, name in ((1, "one"), (2, "two"))
    )
    asked = one.join(two.select("block", "two", "two_more"), "block")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for row, ids, texts in blocks.each_block(batches):
            coded, found = Coded.of(model, texts, blocks.answers(row, "counts"))
            seen, left = (np.concatenate([blocks.answers(row, order + part) for order in ("one", "two")]) for part in ("", "_more"))
            followed = Followed.of(coded, found, seen, left)
            owner, size = np.repeat(np.arange(len(ids)), np.diff(coded.first)), len(ids)
            base = np.log10((coded.count + _SMOOTH) / (model.tokens + _SMOOTH * (model.distinct + 1)))
            score = _mixed(coded, followed) / np.log(10)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids), "held_out": pa.array(~_training(ids, folds)), "n_tokens": pa.array(np.diff(coded.first)),
                "n_known": pa.array(np.bincount(owner, coded.count > 0, size).astype(np.int64)),
                "train_tokens": pa.array(np.full(size, model.tokens)), "base_score": pa.array(np.bincount(owner, base, size)),
                "score": pa.array(score),
                "bits_per_byte": pa.array(-score * np.log2(10) / np.maximum(1, [len(t) for t in texts])),
            })

    return blocks.with_missing_ids(asked.mapInArrow(
        giving_back(scored), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
        "score double, bits_per_byte double"
    ))
