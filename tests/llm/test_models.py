"""Near duplicates, leaks, neighbours, language and scores against direct evaluation on made-up rows."""

import math
import sys
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus import WORD, table, texts

from revlens.llm import language
from revlens.llm.decontamination import find_leaks
from revlens.llm.hashing import words
from revlens.llm.near_duplicates import near_duplicates
from revlens.llm.neighbours import nearest
from revlens.llm.scoring import _branched, learn_and_score
from revlens.llm.worker import giving_back


def lower(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_components_of_near_duplicates(spark):
    rows = texts(8)
    sets = {i: {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if (w := lower(t)) else set() for i, t in rows}
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(table(spark, rows), 4, 80).collect()}
    assert found == {i: (len(s), find(i)) for i, s in sets.items()}
    assert len(set(map(find, sets))) < len(rows) - 20


def test_leaks_are_found_with_changed_numbers_only_if_consistent(spark):
    question = "if a train leaves at 9 and drives 80 km every hour until 12 then how far does it get before it stops"
    items = spark.createDataFrame([(1, question), (2, None), (3, "short")], "item_id long, text string")
    docs = [
        (1, f"well {question} ok"), (2, "so " + question.replace("80", "75").replace("9", "7")), (3, None), (4, ""),
        (5, "a train that never leaves at all drives nobody anywhere and nobody asks how far it got today"), (6, "short"),
    ]
    found = {(r["doc_id"], r["item_id"]): r["same_values"] for r in find_leaks(table(spark, docs), items).collect()}
    assert found == {(1, 1): True, (2, 1): False}


def test_each_copy_of_a_leaked_question_is_judged_by_itself(spark):
    # Questions made up for the test.
    question = "if a train leaves at 9 and drives 80 km every hour until 12 then how far does it get before it stops"
    twice = "one box holds 5 red balls and some more of them while one box holds 6 red balls and some more of them too"
    changed, other = question.replace("80", "75"), question.replace("80", "60").replace("9", "7")
    torn = "if a train leaves at 9 and drives 80 km every single hour until 12 then how far does it really get before it stops"
    items = spark.createDataFrame([(1, question), (2, twice)], "item_id long, text string")
    docs = [
        (1, f"{question} or {' '.join(question.split()[:12]).replace('80', '70')} instead"), (2, f"{changed} and {other}"), (3, f"so {twice}"),
        (4, f"{other} and {torn}"), (5, twice.replace("5", "8")), (6, question.replace("80", "9").replace("leaves at 9", "leaves at 4")),
    ]
    found = {(r["doc_id"], r["item_id"]): (r["share"], r["same_values"]) for r in find_leaks(table(spark, docs), items).collect()}
    assert {k: same for k, (_, same) in found.items()} == {
        (1, 1): True, (2, 1): False, (3, 2): True, (4, 1): True, (5, 2): False, (6, 1): False
    }
    assert found[1, 1][0] == found[2, 1][0] == found[3, 2][0] == 1


def test_neighbours_reach_nine_tenths_of_the_exact_ones(spark):
    vectors = np.random.default_rng(9).normal(size=(1500, 16))
    vectors[7] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(2000, None), (2001, [0.0] * 16), (2002, [math.nan] * 16), (2003, [None] * 16), (2004, [1.0])]
    df = spark.createDataFrame(rows + bad, "id long, v array<double>").repartition(4)
    found: dict = {}
    for r in sorted(nearest(df, df.where("id % 50 = 5 or id > 1999"), 10).collect()):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for q, near in found.items():
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        exact = [i for i in np.lexsort((np.arange(1500), distance)) if i != q][:10]
        hits += len(set(exact) & {i for i, _ in near})
        assert all(abs(s - distance[i]) < 1e-9 for i, s in near) and len(near) == 10
    assert set(found) == set(range(5, 1500, 50)) and hits >= 0.9 * 10 * len(found)
    assert found[5][0] == (7, 0.0)


def test_repeated_query_rows_are_searched_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(12)]
    vectors = spark.createDataFrame(rows, "id long, v array<double>")
    asked = spark.createDataFrame([rows[3], rows[3]], "id long, v array<double>")
    assert [r["vec_id"] for r in nearest(vectors, asked, 4).orderBy("rank").collect()] == [2, 4, 1, 5]
    assert nearest(vectors, asked.limit(0), 4).count() == nearest(vectors.limit(0), asked, 4).count() == 0


def test_languages_of_held_out_texts(spark):
    import random

    r = random.Random(10)
    sounds = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "pf"]}
    make = lambda lang: " ".join("".join(r.choices(sounds[lang], k=3)) for _ in range(30))
    rows = [(i, make(lang), lang) for i in range(200) for lang in [r.choice(["aa", "bb"])]]
    known = spark.createDataFrame(rows[:150] + [(900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(i, t) for i, t, _ in rows[150:]] + [(900, None), (901, ""), (902, "12 !?")], "doc_id long, text string")
    found = {x["doc_id"]: (x["lang_pred"], x["score"]) for x in language.identify(asked, language.learn(known)).collect()}
    assert all(found[i][0] == lang and 0.5 < found[i][1] <= 1 for i, _, lang in rows[150:])
    assert [found[i] for i in (900, 901, 902)] == [("und", 0.0)] * 3


def test_long_texts_cost_the_same_in_pieces(monkeypatch):
    grams = np.array([97 << 24 | 98 << 16 | 97 << 8 | 98, 98 << 24 | 97 << 16 | 98 << 8 | 97, 97 << 8 | 98, 120], np.int64)
    trees = language.ContextTrees(["aa", "bb"], [np.sort(grams), np.sort(grams[:2])], [np.array([1, 2, 5, 9]), np.array([3, 4])]).prepare()
    texts = [b"abab" * 700, b"", b"ba", b"xyz" * 40, "é".encode() * 99]
    whole = trees.measure(texts)
    monkeypatch.setattr(language, "_STEP_BYTES", 64)
    assert np.allclose(trees.measure(texts), whole) and (whole[[0, 2, 3, 4]] > 0).all() and not whole[1].any()


def test_scores_match_counts_and_beat_them_on_held_out_texts(spark):
    rows = texts(11, 300)
    found = {r["doc_id"]: r for r in learn_and_score(table(spark, rows), 10).collect()}
    tokens = {i: [*lower(t), None] for i, t in rows}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    count = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    total, distinct = sum(count.values()), len(count)
    for i, t in tokens.items():
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in t)
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[i], len(t), sum(count[w] > 0 for w in t), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
    assert sum(found[i]["score"] for i in tokens if held[i]) > sum(found[i]["base_score"] for i in tokens if held[i])


def test_short_texts_score_by_the_exact_counts_of_their_contexts(spark):
    rows = texts(12, 400)
    found = {r["doc_id"]: r["score"] for r in learn_and_score(table(spark, rows), 10).collect()}
    tokens = {i: [*lower(t), None] for i, t in rows}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 10 == 0}
    count = Counter(w for i, t in tokens.items() if i not in held for w in t)
    place = {w: int(words(w.encode(), lower=True)[2][0]) if w else 0x5851F42D4C957F2D for w in count}
    grade = {w: n >> (k := max(0, n.bit_length() - 5)) << k for w, n in count.items()}
    order = ["?", *sorted(count, key=lambda w: (grade[w], place[w]))]
    alike = {g: [count[w] + 0.1 for w in count if grade[w] == g] for g in set(grade.values())}
    below = np.cumsum([0, 0.1, *(sum(alike[grade[w]]) / len(alike[grade[w]]) for w in order[1:])])
    nodes = {w: [] for w in order}

    def split(low: int, high: int) -> None:
        if high - low > 1:
            half = (below[low] + below[high]) / 2
            middle = min(range(low + 1, high), key=lambda k: (round(abs(below[k] - half), 6), k))
            for a, b in ((low, middle), (middle, high)):
                for w in order[a:b]:
                    nodes[w].append(((low, high), (a, b), (below[b] - below[a]) / (below[high] - below[low])))
                split(a, b)

    split(0, len(order))
    path = lambda w: [(0, len(order)), *(after for _, after, _ in nodes[w])]
    coded = {i: ["", "", *(w if count[w] else "?" for w in t)] for i, t in tokens.items()}
    contexts = lambda t, k: [("" if t[k - 1] == "?" else t[k - 1],), tuple("" if w == "?" else w for w in t[k - 2 : k])]
    seen = Counter((c, n) for i, t in coded.items() if i not in held for k in range(2, len(t)) for c in contexts(t, k) for n in path(t[k]))
    short = [i for i in held if len(tokens[i]) <= 64]
    for i in short:
        total = 0.0
        for k in range(2, len(coded[i])):
            w = coded[i][k]
            for node, after, share in nodes[w]:
                flat = math.log(share / (1 - share))
                logit = flat
                for c in contexts(coded[i], k):
                    taken = seen[c, after]
                    logit += 0.2 * (math.log((taken + 2 * share) / (seen[c, node] - taken + 2 * (1 - share))) - flat)
                total -= math.log1p(math.exp(-logit))
        assert math.isclose(found[i], total / math.log(10), rel_tol=1e-6)
    assert len(short) > 10


def test_contexts_tell_every_word_from_all_others(spark):
    # Each first word always has the same word after it, out of 3000 that are all equally frequent.
    rows = [(i, " ".join(f"first{k} next{k}" for k in range(i % 100, 3000, 100))) for i in range(400)]
    found = [r for r in learn_and_score(table(spark, rows), 10).collect() if r["held_out"]]
    assert sum(r["score"] for r in found) > 0.72 * sum(r["base_score"] for r in found) > -math.inf


def test_contexts_of_a_shard_need_little_more_memory_than_their_rows():
    n, random = 600_000, np.random.default_rng(13)
    context, code = np.sort(random.integers(0, n // 4, n)), random.integers(0, 1 << 20, n) << 42
    numbers = np.stack([np.ones(n, np.int64), code[np.lexsort((code, context))]], axis=1).ravel()
    tracemalloc.start()
    try:
        _branched(np.unique(context, return_inverse=True)[1], numbers, np.zeros(1, np.int64))
        assert tracemalloc.get_traced_memory()[1] < 110 * n
    finally:
        tracemalloc.stop()


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_a_worker_gives_back_what_a_task_used():
    resident = lambda: int(open("/proc/self/statm").read().split()[1]) * 4096

    def work(batches):
        parts = [np.ones(12_000) for _ in range(2000)]  # too small to be given back one by one
        last = np.ones(1000)
        yield from batches
        del parts
        yield last

    before = resident()
    assert len(list(giving_back(work)(iter([1, 2])))) == 3
    assert resident() - before < 50_000_000
