"""Spelling variants: words one letter apart, grouped under the most frequent form.

Candidate pairs come from an index of variable-length grams:

1. The dictionary keeps short grams where they are rare and replaces frequent ones by
   their extensions, so no gram stands for a large share of the vocabulary for long.
2. A word is decomposed into the dictionary's gram at each of its places.
3. One edit touches only the grams that cover its place; all others stay as they are, counted from
   the word's start on the left and from its end on the right. For each place an edit can
   have, the lists of all untouched grams are merged at once, by one key that stands for
   all of them. Words within one edit share such a key.
4. Pairs that share a key are verified by the edit distance of the letters that its grams leave open.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import materialize

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST = 2
_BASE, _PRIME = 0x9E3779B97F4A7C1, (1 << 61) - 1


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of all texts, A-Z in lower case, with its number of occurrences: word, n."""
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"({WORD})"))).alias("run")).groupBy("run").count()
    return runs.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("count").alias("n"))


def frequent_grams(words: DataFrame, longest: int, share: float) -> frozenset[str]:
    """Grams shorter than `longest` in more than `share` of all words; these are replaced by their extensions.

    At most (letters of a word) / `share` grams can be frequent, whatever the vocabulary.
    """
    sizes = F.array(*[F.lit(k) for k in range(SHORTEST, longest)])
    grams = F.flatten(F.transform(sizes, lambda k: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("word") - k + 1, F.lit(1))), lambda at: F.substring("word", at, k)
    )))
    counts = words.select(F.explode(F.array_distinct(grams)).alias("gram")).groupBy("gram").count()
    return frozenset(r["gram"] for r in counts.where(F.col("count") > share * words.count()).collect())


def decompose(word: str, frequent: frozenset[str], longest: int) -> list[tuple[int, int]]:
    """The dictionary's gram at each place of a word, as a number, and where what decides it ends."""
    grams = []
    for at in range(len(word) - SHORTEST + 1):
        end = at + SHORTEST
        while end - at < longest and word[at:end] in frequent:
            end += 1  # beyond the word's end, too: another letter there would have counted
        grams.append((zlib.crc32(word[at:end].encode()) + 1, end))
    return grams


def edit_keys(word: str, frequent: frozenset[str], longest: int) -> Iterator[tuple[int, bool, str]]:
    """For each place of an edit: a key for all grams it leaves alone, whether it takes a letter, the letters they leave open.

    Left of the edit these are the leading grams that end before it, right of it all that start after it.
    """
    grams, size = decompose(word, frequent, longest), len(word)
    ahead, behind = [0], [0]
    for number, _ in grams:
        ahead.append((ahead[-1] * _BASE + number) % _PRIME)
    for number, _ in reversed(grams):
        behind.append((behind[-1] * _BASE + number) % _PRIME)
    left = covered = 0
    for cut in range(size + 1):
        while left < len(grams) and grams[left][1] <= cut:
            covered = max(covered, grams[left][1])
            left += 1
        for taken in (0, 1) if cut < size else (0,):
            right = max(len(grams) - cut - taken, 0)
            key = ((ahead[left] * _BASE + behind[right]) * _BASE + (size - taken << 24) + cut) % _PRIME
            yield key, taken == 1, word[covered : cut + taken if right else size]


def near_pairs(words: DataFrame, longest: int = 3, share: float = 0.001) -> DataFrame:
    """All pairs of words (id, word, n) that differ by one inserted, deleted or replaced letter, once each: a, a_n, b, b_n."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest, share))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                found = [(row, *k) for row, w in enumerate(part.column(1).to_pylist()) for k in edit_keys(w, frequent.value, longest)]
                rows, keys, taken, left_open = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys, pa.int64()), pa.array(taken, pa.bool_()), pa.array(left_open, pa.string()),
                    part.column(0).take(pa.array(rows)), part.column(2).take(pa.array(rows)),
                ], names=["key", "taken", "open", "id", "n"])

    schema = "key long, taken boolean, open string, id long, n long"
    keys = materialize(words.select("id", "word", "n").mapInArrow(keyed, schema), "spelling_keys")
    one = keys.where("taken").select("key", F.col("id").alias("a"), F.col("n").alias("a_n"), F.col("open").alias("a_open"))
    other = keys.select("key", "taken", F.col("id").alias("b"), F.col("n").alias("b_n"), F.col("open").alias("b_open"))
    # Replacing takes a letter of both words, so such a pair would come twice. Words with one key agree
    # outside their open letters.
    pairs = one.join(other, "key").where((~F.col("taken") | (F.col("a") < F.col("b"))) & (F.levenshtein("a_open", "b_open", 1) == 1))
    return pairs.select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms (id, form) to the last one: id, root. Each round doubles the steps taken."""
    links = materialize(forms.select("id", F.col("form").alias("root")), "spelling_forms")
    while True:
        further = links.select(F.col("id").alias("root"), F.col("root").alias("further"))
        joined = materialize(links.join(further, "root", "left"), "spelling_forms")
        links = joined.select("id", F.coalesce("further", "root").alias("root"))
        if joined.where(F.col("further").isNotNull()).isEmpty():
            return links


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, text: str = "text") -> DataFrame:
    """Group the words of all texts by spelling: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters of at least `min_length` letters that occur `min_count` times. A
    word's form is the most frequent word one letter away (ties: the first in code-point order), if it
    occurs at least `ratio` (2 or more) times as often; else it is NULL. root is the end of the chain of forms, the
    word itself where there is none. n_near counts the words one letter away. NULL texts have no words.
    """
    words = count_words(docs, text).where((F.length("word") >= min_length) & (F.col("n") >= min_count))
    # Numbers of sorted rows ascend, so the smaller of two ids is the first word in code-point order.
    words = materialize(words.orderBy("word").withColumn("id", F.monotonically_increasing_id()), "words")
    both = near_pairs(words).select(F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("id"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )).alias("p")).select("p.*")
    best = both.groupBy("id").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    )
    fits = F.col("best.near_n") >= ratio * F.col("n")
    judged = materialize(words.join(best, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, F.col("best.near_n")).alias("form_n"),
    ), "spelling")
    named = lambda name: words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"))
    roots = _roots(judged.where(F.col("form").isNotNull())).join(named("root"), "root").select("id", "root_word")
    return judged.join(named("form"), "form", "left").join(roots, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"
    )
