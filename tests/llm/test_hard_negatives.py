"""Hard negatives against direct evaluation on made-up vectors."""

import math

import numpy as np

from revlens.llm.hard_negatives import hard_negatives, primes_for, products, residues


def test_residue_products_are_exact():
    r = np.random.default_rng(1)
    for top, inner in ((200, 64), (3, 5), (2**20, 200), (2**27, 150)):
        a, b = r.integers(-top, top + 1, (40, inner)), r.integers(-top, top + 1, (70, inner))
        a[0], b[0] = top, -top
        primes = primes_for(top * top * inner)
        assert (products(residues(a, primes), residues(b, primes), primes) == a @ b.T).all()


def expected(rows: dict, anchors: list, window=(30, 90), positives=5, negatives=10) -> set:
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in rows.items()}
    out = set()
    for a in anchors:
        label, vector = whole[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i) for i, (_, v) in whole.items() if i != a)
        for s, p in [(-s, i) for s, i in scores if whole[i][0] == label][:positives]:
            near = [(-n, i) for n, i in scores if whole[i][0] != label and window[0] * s <= -100 * n <= window[1] * s][:negatives]
            out |= {(a, p, rank, i, s, n) for rank, (n, i) in enumerate(near, 1)}
    return out


def test_same_rows_as_direct_evaluation(spark):
    r = np.random.default_rng(2)
    vectors = r.normal(size=(900, 12)) + r.normal(size=12)
    vectors[300:620] = vectors[300]  # a large group of copies, so that ties decide
    rows = {i: (int(r.integers(3)), v.tolist()) for i, v in enumerate(vectors)}
    anchors = [*range(0, 900, 50), 301]
    odd = [(2000, None, [1.0] * 12), (2001, 1, None), (2002, 1, [math.nan] * 12), (2003, 1, [None] * 12), (2004, 1, [1.0]),
           (None, 1, [9.0] * 12), (2005, 1, [1e30] * 12), (2006, 0, [math.inf] * 12)]
    schema = "rank long, score int, id array<double>"  # names that the operator uses itself
    table = spark.createDataFrame([(i, *v) for i, v in rows.items()] + odd, schema).repartition(5)
    wanted = table.where(f"rank in ({','.join(map(str, anchors))}) or rank >= 2000")
    found = [tuple(x) for x in hard_negatives(table, wanted).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, anchors)
    again = [tuple(x) for x in hard_negatives(table.union(table), wanted.union(wanted)).collect()]
    assert sorted(again) == sorted(found)


def test_few_rows_give_what_there_is(spark):
    schema = "id long, label int, v array<float>"
    assert hard_negatives(spark.createDataFrame([], schema), spark.createDataFrame([], schema)).collect() == []
    few = spark.createDataFrame([(1, 1, [1.0, 0.0]), (2, 1, [1.0, 0.0]), (3, 2, [0.5, 0.5]), (4, 2, [-1.0, 0.0])], schema)
    assert [tuple(r) for r in hard_negatives(few, few.where("id = 1")).collect()] == [(1, 2, 1, 3, 65536, 32768)]
    assert hard_negatives(few, few.where("id > 9")).collect() == []
