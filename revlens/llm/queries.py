"""The corpus operators over a data folder, each with its production parameters.

Every function takes a session and a folder with the tables as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import language, packing, token_store
from revlens.llm.decontamination import find_leaks
from revlens.llm.near_duplicates import near_duplicates
from revlens.llm.neighbours import nearest
from revlens.llm.repeated_bytes import remove_repeated_bytes
from revlens.llm.repeated_lines import remove_repeated_lines
from revlens.llm.repeated_words import remove_repeated_words
from revlens.llm.scoring import learn_and_score
from revlens.llm.tokens import read_tokenizer, tokenizer_file
from revlens.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold by a checksum of its id; fold 0 is held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids (end id 2) and list them as read back from the store."""
    path = run_dir(spark, "token_store")
    token_store.write_store(_table(spark, folder, "documents"), path, read_tokenizer(tokenizer_file()), end_id=2)
    return token_store.read_documents(spark, path, with_ids=False).drop("ids")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents (end id 0) into sequences of at most 2048 token ids."""
    docs = _table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, read_tokenizer(tokenizer_file()), end_id=0, capacity=2048)
    return packing.pack(pieces, 2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with context trees learned on four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    trees = language.learn(docs.where(_fold(5) != 0))
    judged = language.identify(docs.select("doc_id", "text"), trees)
    return judged.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove words in windows of 35 words that occur more than once in the corpus."""
    kept = remove_repeated_words(_table(spark, folder, "documents"), 35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Delete runs of lines that an earlier document or place already has."""
    kept = remove_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80 % of their four-word shingles; the smallest id of a group stays."""
    groups = near_duplicates(_table(spark, folder, "documents"), length=4, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents that hold a benchmark question, with the question's id."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model of nine tenths of them."""
    return learn_and_score(_table(spark, folder, "documents"), folds=10)


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove bytes in strings of 50 bytes that a document with a smaller id has, too."""
    kept = remove_repeated_bytes(_table(spark, folder, "documents"), 50)
    return kept.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
