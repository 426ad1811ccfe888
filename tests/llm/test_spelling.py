"""Spelling variants against direct evaluation on made-up words."""

import random
import re
from collections import Counter

from revlens.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1 or a == b:
        return False
    k = next((k for k in range(len(b)) if a[k] != b[k]), len(b))
    return a[k + 1 :] == b[k + (len(a) == len(b)) :]


def expected(texts: list, min_length: int = 6, min_count: int = 5) -> set:
    lower = lambda w: "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
    count = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in count.items() if len(w) >= min_length and n >= min_count}
    near = {w: sorted((-words[v], v) for v in words if one_edit(w, v)) for w in words}
    form = {w: v[0][1] for w, v in near.items() if v and -v[0][0] >= 5 * words[w]}
    root = lambda w: root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_same_groups_as_direct_evaluation(spark):
    r = random.Random(4)
    parts = ["an", "the", "ß", "tion", "é", "re", "Ing", "so", "aa"]
    texts: list = [None, "", "12 !", "a" * 50_000, f"{'b' * 3000} " * 5, f"{'b' * 2999} " * 25, "aaaaaa " * 9, "×÷×÷×÷ " * 5, "Ÿabcdef " * 5, "aaaaaaa " * 50, "aaaaab, " * 300]
    texts += ["kettless " * 5, "kettles " * 30, "kettle " * 200]  # a chain of forms
    for _ in range(250):
        word = "".join(r.choices(parts, k=r.randint(2, 4)))
        for _ in range(r.randint(1, 4)):
            texts.append(f"{word}-" * r.choice([1, 4, 5, 6, 30, 200]))
            at = r.randint(0, len(word))
            word = r.choice([word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1 :]])
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n long").repartition(5)
    found = [tuple(x) for x in spelling_variants(docs).collect()]
    wanted = expected(texts)
    assert len(found) == len(wanted) and set(found) == wanted
    assert ("kettless", "kettles", "kettle", 5, 1, 30) in wanted


def test_short_words_and_empty_tables(spark):
    texts = ["a b ab abc abd xbd "] * 3
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {tuple(x) for x in spelling_variants(docs, 1, 3).collect()} == expected(texts, 1, 3)
    assert spelling_variants(docs.limit(0)).collect() == []
