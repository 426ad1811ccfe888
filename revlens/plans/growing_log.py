"""A revenue log that grows by numbered runs, with subscription facts that are kept up instead of recomputed.

A refresh over the whole log removes repeated events and aggregates every subscription anew, each day.
Here a run does both for its new events only: it looks for repeats among the stored events of
the same days, and stores facts that merge with those of earlier runs. A late refund is a new event
like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens import config
from revlens.functions.exprs import utc_date
from revlens.operators import subscriptions
from revlens.operators.ledger import held_among
from revlens.plans.tables import read_if_exists, replace_table
from revlens.session import materialize

# After this many runs their facts are folded into one table.
FOLD_RUNS = 50

EVENTS = (
    "event_id bigint, app_id bigint, otid string, name string, ts timestamp, purchased_at timestamp, install_at timestamp, "
    "expiration_at timestamp, product_id string, price decimal(18,6), proceeds decimal(18,6), is_refund boolean, "
    "country_code string, cancel_reason string, day date, run int"
)


@dataclass(frozen=True)
class GrowingLog:
    """Unique production revenue events in folders by run and day, and the facts of each run's subscriptions.

    Runs are numbered from 1. The latest run may be repeated; it then replaces its own rows.
    Copies of an event share its time, so an event is only compared with those of its own day.
    """

    spark: SparkSession
    folder: str
    geos: tuple = config.GEOS

    def events(self, until: int) -> DataFrame:
        """Every production event of the runs up to `until` once, with its day and run."""
        found = read_if_exists(self.spark, f"{self.folder}/events", EVENTS)
        return self.spark.createDataFrame([], EVENTS) if found is None else found.where(F.col("run") <= until)

    def add(self, events: DataFrame, run: int) -> None:
        """Store those of `events`, in the revenue log's columns, that no earlier run has."""
        landed = materialize(subscriptions.production_events(events).withColumn("day", utc_date(F.col("ts"))), "landed_events")
        days = [r["day"] for r in landed.select("day").distinct().collect()]
        stored = self.events(run - 1).where(F.col("day").isin(days)).select("event_id")
        new = landed.join(held_among(stored, landed.select("event_id")), "event_id", "left_anti")
        self._write(new.hint("rebalance", "day"), "events", run, ["day"])
        own = subscriptions.with_subscription_id(self.events(run).where(F.col("run") == run))
        self._write(subscriptions.subscription_facts(own, self.geos, mergeable=True), "facts", run)

    def facts(self, until: int) -> DataFrame:
        """The facts of all subscriptions (see `subscription_facts`) over the runs up to `until`."""
        return subscriptions.merged_facts(self._parts((until - 1) // FOLD_RUNS * FOLD_RUNS, until), self.geos)

    def _write(self, rows: DataFrame, table: str, run: int, by: list[str] | None = None) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*by or []).parquet(f"{self.folder}/{table}/run={run}")

    def _parts(self, folded: int, until: int) -> DataFrame:
        """Facts that `merged_facts` can merge: one table for the runs up to `folded`, and those of each run after it."""
        no_events = self.spark.createDataFrame([], EVENTS)
        schema = subscriptions.subscription_facts(no_events, self.geos, mergeable=True).schema
        runs = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.IntegerType())])).parquet(f"{self.folder}/facts")
        recent = runs.where((F.col("run") > folded) & (F.col("run") <= until)).drop("run")
        if not folded:
            return recent
        path = f"{self.folder}/folded_facts/until={folded}"
        if read_if_exists(self.spark, path, schema) is None:
            replace_table(subscriptions.merged_facts(self._parts(folded - FOLD_RUNS, folded), self.geos), path)
        return recent.unionByName(self.spark.read.schema(schema).parquet(path))
