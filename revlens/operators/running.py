"""Running aggregates per key that stay spread out when one key is huge.

A window partitioned by the key sends every row of a key to one task. Here the
rows are range-partitioned by (key, order) instead, so a key with a large share
of the rows is split over many slices (range boundaries come from a sample
and cut through a big key). Then:

1. inside each (key, slice), a window gives the running value over the slice;
2. per (key, slice) totals are aggregated, and a window over the slices of one
   key (at most one row per slice) turns them into offsets;
3. each row adds its slice's offset to its in-slice value.

Sums and maxima are exact, and every step works on at most one slice's rows.
The sliced rows are checkpointed once, so both uses see the same slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import materialize

SLICE = "_slice"


def _slices(df: DataFrame, slices: int | None) -> int:
    return slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running(df: DataFrame, key: list[str], order: list[str], sums: dict[str, Column] | None = None,
            maxes: dict[str, Column] | None = None, inclusive: bool = True, slices: int | None = None) -> DataFrame:
    """Add running sums and maxima per `key` in `order` as new columns named after the dict keys.

    inclusive=True counts rows up to and including the current row; False counts
    only rows strictly before it in `order`. Maxima ignore NULLs and are NULL over
    an empty range; sums of an empty range are 0.
    """
    sums, maxes = sums or {}, maxes or {}
    values = {**sums, **maxes}
    base = df.select("*", *[c.alias(f"_v_{n}") for n, c in values.items()])
    ranged = materialize(
        base.repartitionByRange(_slices(df, slices), *[F.col(k) for k in key], *[F.col(o) for o in order])
        .withColumn(SLICE, F.spark_partition_id())
    )
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*key, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = ranged.select(
        "*",
        *[F.sum(f"_v_{n}").over(within).alias(f"_l_{n}") for n in sums],
        *[F.max(f"_v_{n}").over(within).alias(f"_l_{n}") for n in maxes],
    )
    totals = ranged.groupBy(*key, SLICE).agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums], *[F.max(f"_v_{n}").alias(f"_t_{n}") for n in maxes]
    )
    before = Window.partitionBy(*key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_o_key_{i}") for i, k in enumerate(key)],
        F.col(SLICE).alias("_o_slice"),
        *[F.sum(f"_t_{n}").over(before).alias(f"_o_{n}") for n in sums],
        *[F.max(f"_t_{n}").over(before).alias(f"_o_{n}") for n in maxes],
    )
    match = [F.col(k).eqNullSafe(F.col(f"_o_key_{i}")) for i, k in enumerate(key)] + [
        F.col(SLICE) == F.col("_o_slice")
    ]
    joined = local.join(offsets, match, "left")
    zero = F.lit(0)
    out = joined.select(
        *df.columns,
        *[(F.coalesce(F.col(f"_o_{n}"), zero) + F.coalesce(F.col(f"_l_{n}"), zero)).alias(n) for n in sums],
        *[F.greatest(F.col(f"_o_{n}"), F.col(f"_l_{n}")).alias(n) for n in maxes],
    )
    return out
