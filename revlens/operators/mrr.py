"""Portfolio monthly recurring revenue from per-app daily snapshots."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.exprs import ts_lit


def portfolio_mrr(app_mrr: DataFrame, apps: DataFrame, as_of: datetime = config.AS_OF,
                  days: int = config.MRR_DAYS) -> DataFrame:
    """Daily MRR and ARR over active non-web apps for the `days` dates ending on as_of's date.

    Each (app, day) counts its latest snapshot computed at or before as_of, since
    recent days are restated by later runs. Days without snapshots show 0.
    """
    today = as_of.date() if as_of.tzinfo is None else as_of.astimezone(config.AS_OF.tzinfo).date()
    first = today - timedelta(days=days - 1)
    active = apps.where((F.col("platform") != "web") & F.col("archived_at").isNull()).select("app_id")
    latest = (
        app_mrr.where(F.col("day").between(F.lit(first), F.lit(today)) & (F.col("computed_at") <= ts_lit(as_of)))
        .join(active, "app_id", "left_semi")
        .groupBy("app_id", "day")
        .agg(F.max(F.struct("computed_at", "mrr")).alias("s"))
        .select("app_id", "day", F.coalesce(F.col("s.mrr"), F.lit(0)).alias("mrr"))
    )
    per_day = latest.groupBy("day").agg(
        F.sum("mrr").cast("decimal(18,6)").alias("mrr"), F.count(F.lit(1)).alias("apps")
    )
    calendar = app_mrr.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(today))).alias("day"))
    zero = F.lit(0).cast("decimal(18,6)")
    out = calendar.join(per_day, "day", "left")
    mrr = F.coalesce(F.col("mrr"), zero)
    return out.select(
        "day",
        mrr.alias("mrr"),
        (mrr * 12).cast("decimal(18,6)").alias("arr"),
        F.coalesce(F.col("apps"), F.lit(0)).cast("bigint").alias("apps"),
    )
