"""Writing and merging Parquet tables.

Plain Parquet has no MERGE. An upsert reads only the target partitions the
update touches, stages the merged partitions in a new folder, and then swaps
them in with dynamic partition overwrite. If the job fails before the swap, the
target is unchanged. This assumes one writer per table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from revlens.session import materialize, run_dir


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The table at `path`, or None. A declared schema also reads a table without rows."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def merge_by_key(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """`current` with the columns and rows of `updates` put in by key.

    Rows without an update stay as they are, new keys are added, and columns that only one side
    has survive: NULL where the other side's row has no partner. An updated column takes the
    update's value, also NULL. NULL keys match each other.
    """
    match = [F.col(f"c.{k}").eqNullSafe(F.col(f"u.{k}")) for k in keys]
    both = current.alias("c").join(updates.withColumn("_new", F.lit(True)).alias("u"), match, "full")
    columns = current.columns + [c for c in updates.columns if c not in current.columns]
    return both.select(*[
        F.col(f"c.{c}") if c not in updates.columns
        else F.col(f"u.{c}") if c not in current.columns
        else F.when(F.col("_new"), F.col(f"u.{c}")).otherwise(F.col(f"c.{c}")).alias(c)
        for c in columns
    ])


def upsert_by_key(spark: SparkSession, path: str, updates: DataFrame, keys: list[str], partition_col: str) -> None:
    """Insert or replace rows of a partitioned table by key (see `merge_by_key`).

    The partition column is one of the keys, so only partitions that the update names are rewritten.
    An update without rows changes nothing.
    """
    updates = materialize(updates, "updates")
    if updates.isEmpty():
        return
    existing = read_if_exists(spark, path)
    if existing is None:
        merged = updates
    else:
        touched = updates.select(partition_col).distinct()
        merged = merge_by_key(existing.join(touched, partition_col, "left_semi"), updates, keys)
    staged = f"{run_dir(spark, 'staged')}/{uuid.uuid4().hex}"
    merged.write.parquet(staged)
    (
        spark.read.schema(merged.schema).parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Replace a table with `df`, in folders by `partition_by` if given; returns its row count.

    The new version is written beside the old one and then renamed into place,
    so a failure while writing leaves the old table as it was, and rows are
    written once. The version before is kept beside it as
    `.<name>.before-<time>`, which readers of the folder skip.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    folder, _, name = path.rpartition("/")
    new = f"{folder}/.{name}.new-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(new)
    jvm = spark.sparkContext._jvm
    target, staged = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, new))
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    before = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{name}.before-{time.time_ns()}")
    files.mkdirs(target.getParent())
    replaced = files.exists(target)
    if replaced and not files.rename(target, before):
        raise OSError(f"cannot move {path} aside")
    if not files.rename(staged, target):
        if replaced:
            files.rename(before, target)
        raise OSError(f"cannot move the new version to {path}")
    spark.catalog.refreshByPath(path)
    return spark.read.schema(df.schema).parquet(path).count()


def append_rows(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    writer = df.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def with_date_partition(df: DataFrame, ts_col: str, name: str = "received_day") -> DataFrame:
    return df.withColumn(name, F.to_date(F.col(ts_col)))
