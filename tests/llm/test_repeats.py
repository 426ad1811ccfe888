"""Removal of repeated words, bytes and lines against direct evaluation on a small made-up corpus."""

import random
from collections import Counter

import numpy as np
import pytest
from corpus import WORD, table, texts

from revlens.llm.repeated_bytes import remove_repeated_bytes
from revlens.llm.repeated_lines import remove_repeated_lines
from revlens.llm.repeated_words import remove_repeated_words


def test_word_windows_that_occur_twice_go_everywhere(spark):
    rows = texts()
    found = {r["doc_id"]: r for r in remove_repeated_words(table(spark, rows), 35).collect()}
    words = {i: WORD.findall(t or "") for i, t in rows}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    assert len(found) == len(rows)
    for i, w in words.items():
        gone = np.zeros(len(w), bool)
        for k in range(len(w) - 34):
            if seen[tuple(w[k : k + 35])] > 1:
                gone[k : k + 35] = True
        kept = " ".join(x for x, g in zip(w, gone, strict=True) if not g)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept"].decode()) == (len(w), gone.sum(), kept)


@pytest.mark.parametrize("many", [0, 2000])
def test_bytes_of_earlier_documents_go(spark, many):
    rows = texts(2)
    found = {r["doc_id"]: r for r in remove_repeated_bytes(table(spark, rows), 50, many=many).collect()}
    earlier: set[bytes] = set()
    for i, t in rows:
        data = (t or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, s in enumerate(strings):
            if s in earlier:
                gone[k : k + 50] = True
        earlier.update(strings)
        assert found[i]["kept"] == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert found[i]["n_removed"] == gone.sum() == sum(s["stop"] - s["start"] for s in found[i]["spans"])


def test_later_line_runs_go(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny"), (3, None), (4, ""), (5, "a"), (6, "q\nb\nc\nd\ne"), (7, "new\nlines\nonly")]
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in remove_repeated_lines(table(spark, rows)).collect()}
    assert found == {
        1: ("a\nb\nc\nd", 4, 0), 2: ("x\n\ny", 7, 4), 3: (None, 0, 0), 4: ("", 1, 0), 5: ("a", 1, 0), 6: ("q\ne", 5, 3),
        7: ("new\nlines\nonly", 3, 0),
    }


def test_exactly_the_later_runs_of_three_lines_and_whole_copies_go(spark):
    r = random.Random(3)
    rows = [(i, "\n".join(r.choices("abcdefgh", k=r.randint(0, 12)))) for i in range(150)]
    found = {x["doc_id"]: x["n_removed"] for x in remove_repeated_lines(table(spark, rows)).collect()}
    seen: set = set()
    for i, t in rows:
        lines = [x for x in t.split("\n") if x]
        gone = set()
        for k in range(len(lines) - 2):
            if tuple(lines[k : k + 3]) in seen:
                gone |= {k, k + 1, k + 2}
            seen.add(tuple(lines[k : k + 3]))
        if 0 < len(lines) < 3:  # whole documents
            if ("whole", *lines) in seen:
                gone = set(range(len(lines)))
            seen.add(("whole", *lines))
        assert found[i] == len(gone)


def test_later_long_lines_and_short_documents_go(spark):
    long, half, other = (" ".join(f"{c}{k}" for k in range(n)) for c, n in (("a", 50), ("b", 25), ("c", 25)))
    rows = [
        (1, f"x\n{long}\ny"), (2, f"{long} \nz"), (3, f"{half}\n{other}"), (4, f"p\n{half}\n\n{other}\nq"), (5, f"{half}\nr"),
        (6, "one\ntwo"), (7, "one\n\ntwo"), (8, "one\ntwo\nthree"), (9, "x"), (10, "x"), (11, long),
    ]
    found = {x["doc_id"]: (x["text"], x["n_removed"]) for x in remove_repeated_lines(table(spark, rows)).collect()}
    changed = {2: ("z", 1), 4: ("p\n\nq", 2), 7: ("", 2), 10: ("", 1), 11: ("", 1)}
    assert found == {i: changed.get(i, (t, 0)) for i, t in rows}


def test_empty_tables_give_empty_results(spark):
    nothing = table(spark, texts()).where("false")
    assert remove_repeated_words(nothing).count() == remove_repeated_bytes(nothing).count() == remove_repeated_lines(nothing).count() == 0
