"""Label rules: match kinds, priority order, and rule lists of any length."""

import random

from pyspark.sql import functions as F

from revlens import config
from revlens.functions.rules import exact_lookup, first_label, load_rules, with_label

RULES = "rule_id bigint, scope string, priority int, kind string, keywords array<string>, label string, app_id bigint"


def rules_df(spark, rows):
    return spark.createDataFrame(rows, RULES)


def test_first_matching_rule_wins_by_priority(spark):
    rules = rules_df(spark, [
        (1, "store", 20, "any", ["sleep"], "Sleep Later", None),
        (2, "store", 10, "all", ["deep", "sleep"], "Deep Sleep", None),
        (3, "store", 30, "prefix", ["com.kiln"], "Kiln", None),
        (4, "store", 5, "any", [], "Never", None),
        (5, "other", 1, "any", ["sleep"], "Other Scope", None),
    ])
    subjects = spark.createDataFrame(
        [("com.deep.SLEEP",), ("sleepwell",), ("com.kiln.app",), ("x.com.kiln",), ("",), (None,)], "s string"
    )
    label = first_label(load_rules(rules, "store"), F.lower(F.col("s")))
    got = [r[0] for r in subjects.select(label).collect()]
    assert got == ["Deep Sleep", "Sleep Later", "Kiln", None, None, None]


def test_exact_lookup_keeps_lowest_priority_per_key(spark):
    rules = rules_df(spark, [
        (1, "spend", 20, "exact", ["Lumen", "lumen "], "Lumen B", 2),
        (2, "spend", 10, "exact", ["LUMEN"], "Lumen A", 1),
        (3, "spend", 30, "exact", ["Maple", None], "Maple", 3),
    ])
    got = {r["key"]: r["app_id"] for r in exact_lookup(rules, "spend", lambda k: F.lower(F.trim(k))).collect()}
    assert got == {"lumen": 1, "maple": 3}


def test_long_rule_lists_label_like_short_ones(spark, monkeypatch):
    """20,000 rules; the direct evaluation tries them all in order. Subjects and rules are made up."""
    r = random.Random(6)
    text = lambda n: "".join(r.choices("ab.é", k=n))
    rows = [(i, "store", r.randrange(50_000), r.choice(["any", "all", "prefix", "exact"]),
             [text(r.randint(5, 14)) for _ in range(r.randint(0, 3))] + [None] * (i % 3 == 0), f"L{i}", None) for i in range(20_000)]
    rows += [(30_000, "store", 60_000, "any", ["B"], "short", None), (30_001, "store", 60_001, "any", [""], "rest", None)]
    subjects = [None, "", "é"] + [text(r.randint(1, 40)) for _ in range(300)] + [r.choice(rows[i][4] or ["x"]) for i in range(200)]

    def direct(subject, rules):
        if subject is None:
            return None
        for _, _, _, kind, keywords, label, _ in rules:
            words = [k.lower() for k in keywords if k is not None]
            tests = {"any": lambda k: k in subject, "all": lambda k: k in subject, "prefix": subject.startswith, "exact": subject.__eq__}
            if words and (all if kind == "all" else any)(map(tests[kind], words)):
                return label

    df = spark.createDataFrame([(s,) for s in subjects], "s string")
    ordered = sorted(rows, key=lambda x: (x[2], x[0]))
    found = with_label(df, rules_df(spark, rows), "store", F.col("s"), "label").collect()
    assert sorted((x["s"] or "", x["label"] or "") for x in found) == sorted((s or "", direct(s, ordered) or "") for s in subjects)
    some = rules_df(spark, rows[:150])
    compiled = with_label(df, some, "store", F.col("s"), "label").collect()
    monkeypatch.setattr(config, "COMPILED_RULES", 100)
    joined = with_label(df, some, "store", F.col("s"), "label").collect()
    assert sorted(map(str, compiled)) == sorted(map(str, joined))


def test_long_exact_lists_are_not_broadcast(spark, monkeypatch):
    rules = rules_df(spark, [(i, "price", i, "exact", [f"price_{i}a", f"price_{i}b"], "App", i) for i in range(3)])
    monkeypatch.setattr(config, "BROADCAST_RULE_KEYS", 5)
    assert {r["key"]: r["app_id"] for r in exact_lookup(rules, "price").collect()} == {f"price_{i}{k}": i for i in range(3) for k in "ab"}
