"""Documents without an id, and columns whose names operators use themselves."""

from corpus import table, texts
from pyspark.sql import functions as F

from revlens.llm.near_duplicates import near_duplicates
from revlens.llm.repeated_bytes import remove_repeated_bytes
from revlens.llm.repeated_lines import remove_repeated_lines
from revlens.llm.repeated_words import remove_repeated_words
from revlens.llm.scoring import learn_and_score


def test_documents_without_an_id_stay_and_come_first(spark):
    passage = " ".join(f"w{k}" for k in range(60))
    rows = [(None, passage), (None, passage), (None, None), (2, passage), (3, f"start {passage}"), (4, "else")]
    docs = table(spark, rows)
    words = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in remove_repeated_words(docs).collect())
    assert words == [(0, 0, 0), (0, 60, 60), (0, 60, 60), (2, 60, 60), (3, 61, 60), (4, 1, 0)]
    size = len(passage)
    found = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in remove_repeated_bytes(docs).collect())
    assert found == [(0, 0, 0), (0, size, 0), (0, size, 0), (2, size, size), (3, size + 6, size), (4, 4, 0)]
    scores = learn_and_score(docs).collect()
    assert sorted(r["n_tokens"] for r in scores if r["doc_id"] is None) == [1, 61, 61]
    assert len(scores) == 6
    lines = remove_repeated_lines(docs).where("doc_id is null").collect()
    assert [r["n_removed"] for r in lines] == [0, 0, 0]


def test_equal_documents_are_linked_beside_one_without_an_id(spark):
    rows = texts(size=12)
    copies = [(900 + i, t) for i, t in rows[:5]]
    docs = table(spark, rows + copies)
    with_gaps = docs.unionByName(docs.where("doc_id < 8").withColumn("doc_id", F.lit(None).cast("long")))
    components = lambda found: {r["doc_id"]: r["component_id"] for r in found.where("doc_id is not null").collect()}
    assert components(near_duplicates(with_gaps)) == components(near_duplicates(docs))


def test_a_column_named_like_a_step_of_line_removal_stays(spark):
    docs = table(spark, [(1, "a\nb\nc"), (2, "a\nb\nc\nd")]).withColumn("removed", F.lit("mine"))
    found = {r["doc_id"]: (r["text"], r["removed"]) for r in remove_repeated_lines(docs).collect()}
    assert found == {1: ("a\nb\nc", "mine"), 2: ("d", "mine")}
