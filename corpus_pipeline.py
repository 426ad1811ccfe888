"""From raw documents to packed training sequences.

STAGES run in order. Each takes (session, documents, folder of the stored tables)
and returns a table that is written and read again for the next stage. All but
the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import language, packing
from revlens.llm.decontamination import find_leaks
from revlens.llm.near_duplicates import near_duplicates
from revlens.llm.repeated_lines import remove_repeated_lines
from revlens.llm.tokens import read_tokenizer, tokenizer_file
from revlens.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the identified language into `lang`; documents without any language (no letters, no text) go."""
    judged = language.identify(docs, language.learn(docs)).where(F.col("lang_pred") != language.UNKNOWN)
    return judged.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete line runs that an earlier document has; documents left without text go."""
    kept = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Documents without an id stay, since they can't be told apart. Rows that share an id stay or go together.
    """
    firsts = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    kept = docs.join(firsts, "doc_id", "left_semi").select(docs.columns)
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark question go."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of at most 2048 token ids."""
    return packing.pack(packing.token_pieces(docs, read_tokenizer(tokenizer_file()), end_id=0, capacity=2048), 2048)


STAGES = [
    ("language", known_languages),
    ("repeated_lines", new_lines),
    ("near_duplicates", one_of_each),
    ("decontamination", unseen_by_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
