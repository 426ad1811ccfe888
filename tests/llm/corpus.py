"""A small made-up corpus with copies, shared passages, odd rows and a brute-force view of it."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed: int = 1, size: int = 120) -> list[tuple[int, str | None]]:
    """Invented documents: plain, exact and near copies, shared passages, NULL, empty, blank, long and repetitive ones."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdeéßx", k=r.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(r.choices(vocabulary, k=n))
    passage = prose(60)
    docs: list[str | None] = [prose(r.randint(1, 150)) for _ in range(size)]
    for i in range(0, size, 6):
        words = docs[i].split(" ")
        words[len(words) // 2] = "Changed"
        docs.append(" ".join(words))
        docs.append(docs[i])
        docs.append(f"{prose(r.randint(0, 30))}\n{passage}  {prose(r.randint(0, 30))}")
    docs += [None, "", " \n\t ", "one", "the " * 400, f"{passage} {passage}", prose(5000), "\x1c a\x00b \x85", "12 km."]
    return list(enumerate(docs, 3))


def table(spark, rows):
    """The corpus as a table with extra columns whose names operators use themselves."""
    return spark.createDataFrame(
        [(i, t, "x", 7, None) for i, t in rows], "doc_id long, text string, block string, n_removed int, answers string"
    ).repartition(5)
