"""Near-duplicate clusters confirmed in blocks give the components of direct evaluation."""

import random

import pytest
from corpus import WORD, table

from revlens.llm.near_duplicates import near_duplicates


def direct(rows, length=4, percent=80):
    sets = {}
    for i, t in rows:
        w = WORD.findall(t.lower())
        sets[i] = {tuple(w[k : k + length]) for k in range(len(w) - length + 1)}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("block", [600, 3000, 1 << 22])
def test_blocks_lose_no_link(spark, block):
    """Invented texts: copies around one original, and chains whose ends are no longer alike."""
    r = random.Random(5)
    word = lambda: str(r.randrange(10**6))
    original = [word() for _ in range(80)]
    rows = []
    for _ in range(60):
        near = list(original)
        for k in r.sample(range(80), r.randint(0, 3)):
            near[k] = word()
        rows.append(near)
    chain = list(original)
    for k in range(40):
        chain[2 * k % 80] = word()
        rows.append(list(chain))
    r.shuffle(rows)
    rows = [(i, " ".join(words)) for i, words in enumerate(rows, 1)]
    found = {x["doc_id"]: x["component_id"] for x in near_duplicates(table(spark, rows), length=4, block=block).collect()}
    assert found == direct(rows)
