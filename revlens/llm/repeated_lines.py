"""Removal of repeated runs of lines, in DataFrame functions only.

Lines are compared by a 64-bit hash of their trimmed text. Blank lines never
match, and a run goes on across them.

1. Winnowing: every pair of neighbouring lines has a hash; of every two
   neighbouring pairs the smaller is kept as a fingerprint. So each stretch of
   three lines holds a fingerprint, and its copies hold the same one.
2. A fingerprint is extended by a line to either side. Equal extended fingerprints
   are joined to their first occurrence in the corpus (smallest document, then
   place), not to each other.
3. One or two lines with 50 or more words are fingerprints of their own, and so is
   a whole document of one or two lines, which matches only another whole document.
4. The lines of all later occurrences are deleted. Longer runs are made of such
   stretches, so they go as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import materialize

# Words that make a run of fewer than three lines long enough to count.
_LONG = 50


def _words(line: Column) -> Column:
    """Number of words of a trimmed line."""
    return F.size(F.split(line, r"\s+"))


def _short_runs(docs: DataFrame) -> DataFrame:
    """Runs of one or two lines that count: long ones, and whole documents."""
    filled = F.filter(F.transform(F.split("text", "\n"), lambda x: F.trim(x)), lambda x: x != "")
    lines = docs.select("doc_id", F.transform(filled, lambda x: F.struct(F.xxhash64(x).alias("hash"), _words(x).alias("words"))).alias("lines"))
    size = F.size("lines")
    whole = lines.where(size.between(1, 2)).select(
        F.xxhash64(F.lit("whole"), F.col("lines.hash")).alias("stretch"), "doc_id", F.lit(0).alias("line"), size.alias("length")
    )
    each = lines.select("doc_id", "lines", F.posexplode("lines").alias("line", "one")).select(
        "doc_id", "line", "one", F.get("lines", F.col("line") + 1).alias("two")
    )
    runs = F.array(
        F.when(F.col("one.words") >= _LONG, F.struct(F.xxhash64("one.hash").alias("stretch"), F.lit(1).alias("length"))),
        F.when(
            F.col("one.words") + F.col("two.words") >= _LONG,
            F.struct(F.xxhash64("one.hash", "two.hash").alias("stretch"), F.lit(2).alias("length")),
        ),
    )
    long = each.select("doc_id", "line", F.explode(runs).alias("run")).where(F.col("run").isNotNull())
    return whole.union(long.select("run.stretch", "doc_id", "line", "run.length"))


def _fingerprints(docs: DataFrame) -> DataFrame:
    """One row per run to compare: its hash, document, first place among the filled lines and number of lines."""
    hashed = docs.select(
        "doc_id",
        F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(F.trim(x))).alias("lines"),
    ).where(F.size("lines") >= 3)
    pairs = hashed.withColumn(
        "pairs",
        F.zip_with(F.slice("lines", 1, F.size("lines") - 1), F.slice("lines", 2, F.size("lines") - 1), lambda a, b: F.xxhash64(a, b)),
    )
    # A pair is kept if it is not larger than its neighbour before or after.
    around = F.arrays_zip(
        F.col("pairs").alias("pair"),
        F.concat(F.array(F.lit(None).cast("long")), F.col("pairs")).alias("left"),
        F.slice("pairs", F.lit(2), F.size("pairs")).alias("right"),
    )
    chosen = pairs.select("doc_id", "lines", F.posexplode(around)).where(
        F.col("col.pair").isNotNull() & ((F.col("col.pair") <= F.col("col.left")) | (F.col("col.pair") <= F.col("col.right")))
    )
    start = F.explode(F.array(F.col("pos") - 1, F.col("pos"))).alias("line")
    stretches = chosen.select("doc_id", "lines", start).where((F.col("line") >= 0) & (F.col("line") + 2 < F.size("lines")))
    three = F.xxhash64(*[F.get("lines", F.col("line") + k) for k in range(3)]).alias("stretch")
    return stretches.select(three, "doc_id", "line", F.lit(3).alias("length")).union(_short_runs(docs))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Delete later copies of line runs. Keeps all columns, replaces `text`, adds n_lines and n_removed.

    `docs` has a unique doc_id and text; columns named n_lines or n_removed are
    replaced. Every line goes that lies in three consecutive lines which occur in a
    document with a smaller id, or earlier in the same one. One or two lines go too if
    they have 50 or more words, or if they are all of a document and of an earlier one.
    Other repeats stay.
    NULL texts stay NULL and have no lines.
    """
    docs = docs.drop("n_lines", "n_removed")
    found = materialize(_fingerprints(docs), "line_fingerprints")
    first = found.groupBy("stretch").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), F.max(F.struct("doc_id", "line")).alias("last")
    ).where("first != last").select("stretch", "first")
    later = found.join(first, "stretch").where(F.struct("doc_id", "line") > F.col("first"))
    repeated = later.select("doc_id", F.explode(F.sequence(F.col("line"), F.col("line") + F.col("length") - 1)).alias("line"))
    removed = repeated.groupBy("doc_id").agg(F.collect_set("line").alias("_removed"))  # at most a document's lines
    joined = docs.join(removed, "doc_id", "left").withColumn("_lines", F.split("text", "\n"))
    # `_removed` counts filled lines only; blank lines stay where they are.
    filled = F.filter(F.transform("_lines", lambda x, i: F.when(F.trim(x) != "", i)), lambda i: i.isNotNull())
    joined = joined.withColumn("_filled", F.when(F.col("_removed").isNotNull(), filled))
    gone = F.transform("_removed", lambda k: F.get("_filled", k))
    left = F.array_except(F.transform("_lines", lambda _, i: i), gone)
    kept = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept)
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")).cast("long").alias("n_lines"),
        F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed")).cast("long").alias("n_removed"),
    )
