"""Jobs that write tables: spend sync, MRR upsert, unified ledger, billing backfill, daily refresh.

Every job takes the folder of input tables and the paths it writes to as
arguments. Writes go through a staged copy (see `revlens.plans.tables`), so a
failed job leaves the previous table readable.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens import config
from revlens.functions.exprs import nonempty, ts_lit
from revlens.operators import billing, cohorts, ledger, mrr, roas, spend, subscriptions
from revlens.plans.growing_ledger import GrowingLedger
from revlens.plans.growing_log import GrowingLog
from revlens.plans.tables import append_rows, read_if_exists, replace_table, upsert_by_key
from revlens.session import configure, materialize, run_dir
from revlens.sources import Tables
from revlens.sources.tables import BILLING_EVENTS, LEDGER

SPEND_KEYS = ["app_id", "geo", "date"]
SPEND_COLUMNS = ["app_id", "geo", "date", "app_name", "spend_usd"]
SPEND_SCHEMA = "app_id bigint, geo string, date date, app_name string, spend_usd decimal(18,2)"

log = logging.getLogger(__name__)


def _utc_day(ts: datetime):
    return ts.astimezone(config.AS_OF.tzinfo).date() if ts.tzinfo else ts.date()


# Spend


def spend_window(rollup: DataFrame, as_of: datetime, days: int | None) -> DataFrame:
    """Rollup rows of the `days` UTC dates ending on as_of's date; all rows when days is None."""
    if days is None:
        return rollup
    last = _utc_day(as_of)
    first = last - timedelta(days=days - 1)
    return rollup.where(F.col("date").between(F.lit(first), F.lit(last)))


def sync_spend(spark: SparkSession, base: str, spend_table: str, unmapped_path: str | None = None,
               as_of: datetime = config.AS_OF, days: int | None = config.SPEND_RELOAD_DAYS) -> DataFrame:
    """Load spend reports into the date-partitioned spend table.

    Rows of the window are upserted by (app_id, geo, date); stored rows outside
    the window, and window keys the reports no longer carry, keep their value.
    `days=None` reloads every date. The unmapped-label report is replaced on
    each run when a path is given. Returns the stored rows of the window.
    """
    configure(spark)
    t = Tables(spark, base)
    lines = spend.normalize_spend(spend.spend_report_rows(t.spend_reports), t.label_rules)
    updates = spend_window(spend.spend_rollup(lines, t.apps), as_of, days).select(*SPEND_COLUMNS)
    upsert_by_key(spark, spend_table, updates, SPEND_KEYS, "date")
    if unmapped_path:
        replace_table(spend.unmapped_spend_labels(lines), unmapped_path)
    stored = read_if_exists(spark, spend_table)
    return spend_window(updates.limit(0) if stored is None else stored.select(*SPEND_COLUMNS), as_of, days)


# Portfolio MRR


def upsert_portfolio_mrr(spark: SparkSession, base: str, mrr_table: str, as_of: datetime = config.AS_OF,
                         days: int = config.MRR_DAYS) -> DataFrame:
    """Recompute the trailing days of portfolio MRR and upsert them by day.

    Past days are restated by later snapshots, so each run replaces its whole
    window; older days stay as written. Returns the stored rows of the window.
    """
    configure(spark)
    t = Tables(spark, base)
    daily = mrr.portfolio_mrr(t.app_mrr, t.apps, as_of, days)
    upsert_by_key(spark, mrr_table, daily, ["day"], "day")
    last = _utc_day(as_of)
    first = last - timedelta(days=days - 1)
    return (
        spark.read.parquet(mrr_table)
        .where(F.col("day").between(F.lit(first), F.lit(last)))
        .select("day", "mrr", "arr", "apps")
    )


# Unified ledger


def build_unified_ledger(spark: SparkSession, base: str, out_path: str) -> DataFrame:
    """Write stored ledger rows plus both providers' newly ingested rows as one table."""
    configure(spark)
    t = Tables(spark, base)
    sub_rows = ledger.subscription_webhook_ingest(t.sub_webhooks, t.ledger, t.label_rules)
    bill_rows = ledger.billing_webhook_ingest(t.billing_events, t.invoices, t.products, t.label_rules, t.ledger)
    replace_table(ledger.unified_ledger(t.ledger, sub_rows, bill_rows), out_path)
    return spark.read.parquet(out_path)


# Billing backfill

BACKFILL_COLUMNS = [
    "stripe_dedupe_key", "transaction_type", "event_type", "app_name", "product_id", "price", "received_at",
    "original_transaction_id", "app_user_id", "is_sandbox", "backfilled",
]


@dataclass
class Backfill:
    """A backfill's rows to write and its run summary (both lazy)."""

    rows: DataFrame
    counts: DataFrame


def plan_backfill(invoices: DataFrame, charges: DataFrame, products: DataFrame, rules: DataFrame,
                  stored: DataFrame, since: datetime, only_app: str | None = None) -> Backfill:
    """Billing history since `since` not yet in the ledger, as ledger rows.

    A candidate is skipped when its (dedupe key, transaction type) is stored.
    The ledger side of that check is the stored key set, joined by key; it is
    never collected.
    """
    since_s = int(since.timestamp())
    inv = invoices.where(F.col("created") >= since_s)
    ch = charges.where(F.col("created") >= since_s)
    candidates = (
        billing.invoice_ledger_rows(inv, products, rules)
        .unionByName(billing.refund_ledger_rows(ch, invoices, products, rules))
        .unionByName(billing.charge_ledger_rows(ch, rules))
    )
    candidates = candidates.withColumn("received_at", F.timestamp_millis(F.col("purchased_at_ms")))
    if only_app:
        candidates = candidates.where(F.lower(F.col("app_name")) == F.lit(only_app.lower()))
    stored_keys = (
        stored.where(F.col("stripe_dedupe_key").isNotNull())
        .select("stripe_dedupe_key", "transaction_type")
        .distinct()
        .withColumn("_stored", F.lit(True))
    )
    marked = candidates.join(stored_keys, ["stripe_dedupe_key", "transaction_type"], "left")
    fresh = marked.where(F.col("_stored").isNull())
    rows = fresh.select(
        *[c for c in BACKFILL_COLUMNS if c != "backfilled"],
        F.lit(True).alias("backfilled"),
        "proceeds", "price_local", "currency", "store", "environment", "country_code", "purchased_at_ms",
    )
    # Paid invoices the classifier drops (no positive amount), counted before the app filter.
    zero = inv.where((F.col("status") == "paid") & ~F.coalesce(F.col("amount_paid") > 0, F.lit(False)))
    tally = marked.select("transaction_type", "event_type", "_stored", F.lit(False).alias("_zero")).unionByName(
        zero.select(F.lit(True).alias("_zero")), allowMissingColumns=True
    )
    new = F.col("_stored").isNull() & ~F.col("_zero")
    counts = tally.agg(
        F.count_if(new).alias("written"),
        F.count_if(new & (F.col("transaction_type") == "refund")).alias("refunds"),
        F.count_if(new & (F.col("event_type") == "charge.succeeded")).alias("charges"),
        F.count_if(F.col("_stored").isNotNull()).alias("duplicates"),
        F.count_if(F.col("_zero")).alias("zero_invoices"),
    ).select(*[F.col(c).cast("bigint") for c in ("written", "refunds", "charges", "duplicates", "zero_invoices")])
    return Backfill(rows, counts)


def ledger_rows_for_append(rows: DataFrame) -> DataFrame:
    """Backfilled rows in the stored ledger layout."""
    return rows.select(
        F.concat(F.lit("backfill:"), F.col("stripe_dedupe_key"), F.lit(":"), F.col("transaction_type")).alias("event_id"),
        "event_type", "transaction_type", "app_name", "product_id", "price", "proceeds", "price_local", "currency",
        F.lit("STRIPE").alias("store"), "environment", "country_code", "received_at", "purchased_at_ms",
        F.lit(False).alias("is_trial_conversion"), "app_user_id", "original_transaction_id", "is_sandbox",
        F.lit(False).alias("recovered_from_billing"), F.lit(None).cast("decimal(18,6)").alias("lifetime_spend"),
        F.lit(None).cast("bigint").alias("lifetime_payments"), "stripe_dedupe_key", F.lit(True).alias("backfilled"),
        F.lit(False).alias("relabeled_from_legacy"),
    )


def run_backfill(spark: SparkSession, base: str, ledger_path: str, since: datetime | None = None,
                 only_app: str | None = None, dry_run: bool = False, as_of: datetime = config.AS_OF) -> Backfill:
    """Import billing history into the ledger at `ledger_path` unless dry_run.

    Rows and counts are materialised to the run folder before the append, so the
    returned frames describe this run, not a re-evaluation against the grown ledger.
    """
    configure(spark)
    t = Tables(spark, base)
    since = since or (as_of - timedelta(days=config.INSTALL_COHORT_DAYS))
    stored = spark.read.parquet(ledger_path)
    plan = plan_backfill(t.invoices, t.charges, t.products, t.label_rules, stored, since, only_app)
    folder = run_dir(spark, "backfill")
    plan.rows.write.parquet(f"{folder}/rows")
    plan.counts.write.parquet(f"{folder}/counts")
    rows = spark.read.parquet(f"{folder}/rows")
    if not dry_run:
        append_rows(ledger_rows_for_append(rows), ledger_path)
    return Backfill(rows.select(*BACKFILL_COLUMNS), spark.read.parquet(f"{folder}/counts"))


# Daily cohort refresh

# Snapshot slices: output, the column that names the slice, and the order of its rows.
SNAPSHOT_SLICES = {
    "churn_cohorts": ("plan", ["week"]),
    "refund_cohorts": ("plan", ["week"]),
    "retention_cohorts": ("plan", ["cohort_day", "milestone"]),
    "roas_cohorts": ("geo", ["cohort_day"]),
    "proas_inputs": ("geo", ["cohort_day"]),
    "weekly_proceeds_estimate": ("geo", ["value"]),
}


def snapshot_payloads(df: DataFrame, output: str, generated_at: datetime) -> DataFrame:
    """One record per (app_id, slice) with the slice's rows, in order, as a JSON array.

    A slice holds the cohorts of one app inside the report horizon (weeks or
    days), so its size is bounded by the horizon, not by the event volume. Fields
    without a value are written as null.
    """
    slice_col, order = SNAPSHOT_SLICES[output]
    body = [c for c in df.columns if c not in ("app_id", slice_col)]
    rows = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order + [c for c in body if c not in order]])))
    return df.groupBy("app_id", slice_col).agg(rows.alias("_rows")).select(
        F.lit(output).alias("output"),
        "app_id",
        F.col(slice_col).alias("slice"),
        ts_lit(generated_at).alias("generated_at"),
        F.size("_rows").cast("bigint").alias("rows"),
        F.to_json("_rows", {"ignoreNullFields": "false"}).alias("payload"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass
class RefreshInputs:
    """The revenue log scanned once: deduplicated production events and subscription facts, written once."""

    production: DataFrame
    unique: DataFrame
    facts: DataFrame
    params: config.Params

    @classmethod
    def load(cls, spark: SparkSession, base: str, params: config.Params) -> RefreshInputs:
        configure(spark)
        t = Tables(spark, base)
        production = materialize(subscriptions.production_events(t.revenue_events), "refresh")
        unique = subscriptions.with_subscription_id(production)
        return cls(production, unique, materialize(subscriptions.subscription_facts(unique), "refresh"), params)

    def build(self, output: str, spend_rows: Callable[[], DataFrame]) -> DataFrame:
        """One refresh output, from the shared scan and, where it needs them, the spend rows."""
        p = self.params
        if output == "churn_cohorts":
            return cohorts.churn_cohorts(self.facts, p)
        if output == "refund_cohorts":
            return cohorts.refund_cohorts(self.facts, p)
        if output == "retention_cohorts":
            return cohorts.retention_cohorts(self.facts, p)
        if output == "roas_cohorts":
            return roas.roas_cohorts(self.revenue, self.facts, spend_rows(), p)
        if output == "proas_inputs":
            return roas.proas_inputs(self.facts, spend_rows(), p)
        return roas.weekly_proceeds_estimate(self.production, p)

    @cached_property
    def revenue(self) -> DataFrame:
        return materialize(roas.cohort_revenue_by_age(self.unique, self.facts, self.params), "refresh")

    def published(self, output: str, rows: DataFrame) -> DataFrame:
        """The rows of an output as its snapshots show them: with revenue curve and break-even age, if they are about returns."""
        if output != "roas_cohorts":
            return rows
        curves = roas.revenue_curves(self.revenue, self.params)
        reached = roas.break_even_age(curves, rows).select(*roas.COHORT_KEY, "break_even_age")
        return rows.join(reached, roas.COHORT_KEY, "left").join(curves, roas.COHORT_KEY, "left")


def computed_spend(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return spend.spend_rollup(spend.normalize_spend(spend.spend_report_rows(t.spend_reports), t.label_rules), t.apps)


def cohort_snapshots(spark: SparkSession, base: str, as_of: datetime = config.AS_OF) -> DataFrame:
    """Snapshot records of every sliced refresh output, from one scan of the revenue log."""
    inputs = RefreshInputs.load(spark, base, config.Params(as_of=as_of))
    frames = {name: inputs.build(name, lambda: computed_spend(spark, base)) for name in SNAPSHOT_SLICES}
    return union_all([snapshot_payloads(inputs.published(name, frame), name, as_of) for name, frame in frames.items()])


def daily_refresh(spark: SparkSession, base: str, out_dir: str, as_of: datetime = config.AS_OF,
                  load: Callable[[], RefreshInputs] | None = None) -> DataFrame:
    """Rebuild every refresh output under `out_dir` and return the status table.

    `load` can give the inputs in place of a scan of the whole revenue log (see `refresh_with_new_events`).

    Each output is built and written on its own; a failure is logged and recorded,
    its earlier table and snapshots stay, and the rest go on. The ROAS and
    projection outputs use all spend reports. When the spend sync fails, they use
    the spend table as an earlier run stored it, or no spend at all. Snapshot
    records go to `out_dir/snapshots/output=<name>`.
    """
    out_dir = out_dir.rstrip("/")
    spend_table = f"{out_dir}/spend"
    status: list[tuple] = []

    def attempt(name: str, build: Callable[[], int]) -> None:
        try:
            status.append((name, int(build()), True))
        except Exception:
            log.exception("refresh output %s failed", name)
            status.append((name, None, False))

    @cache
    def inputs() -> RefreshInputs:
        return load() if load else RefreshInputs.load(spark, base, config.Params(as_of=as_of))

    def publish(name: str) -> int:
        rows = replace_table(inputs().build(name, spend_rows), f"{out_dir}/{name}")
        if name in SNAPSHOT_SLICES:
            payloads = snapshot_payloads(inputs().published(name, spark.read.parquet(f"{out_dir}/{name}")), name, as_of)
            replace_table(payloads.drop("output"), f"{out_dir}/snapshots/output={name}")
        return rows

    @cache
    def spend_rows() -> DataFrame:
        if ("spend_sync", True) in [(n, ok) for n, _, ok in status]:
            return materialize(computed_spend(spark, base).select(*SPEND_COLUMNS), "refresh_spend")
        stored = read_if_exists(spark, spend_table)
        return spark.createDataFrame([], SPEND_SCHEMA) if stored is None else stored.select(*SPEND_COLUMNS)

    for name in ("churn_cohorts", "refund_cohorts", "retention_cohorts"):
        attempt(name, lambda name=name: publish(name))
    attempt("spend_sync", lambda: sync_spend(spark, base, spend_table, f"{out_dir}/unmapped_spend_labels", as_of).count())
    for name in ("roas_cohorts", "proas_inputs", "weekly_proceeds_estimate"):
        attempt(name, lambda name=name: publish(name))
    all_ok = all(ok for _, _, ok in status)
    return spark.createDataFrame(
        [(n, r, ok, all_ok) for n, r, ok in status], "output string, rows bigint, ok boolean, all_ok boolean"
    )


def refresh_with_new_events(spark: SparkSession, base: str, log: GrowingLog, events: DataFrame, run: int, out_dir: str,
                            as_of: datetime = config.AS_OF) -> DataFrame:
    """The daily refresh from a log that only takes in new events, as its run number `run`.

    `events` may repeat what earlier runs had. The tables equal those of a full rebuild over all events so far.
    """
    configure(spark)

    def load() -> RefreshInputs:
        log.add(events, run)
        production = log.events(run)
        facts = materialize(log.facts(run), "refresh")
        return RefreshInputs(production, subscriptions.with_subscription_id(production), facts, config.Params(as_of=as_of))

    return daily_refresh(spark, base, out_dir, as_of, load)


# Webhook ingest into the ledger table


@dataclass
class Ingest:
    """Rows one ingest run appended, per provider, and the deliveries it rejected."""

    sub_rows: DataFrame
    billing_rows: DataFrame
    sub_rejects: DataFrame
    billing_rejects: DataFrame


def as_ledger_rows(df: DataFrame, event_id) -> DataFrame:
    """New ingest rows in the stored ledger's layout; columns a provider lacks are NULL."""
    have = set(df.columns)
    cols = []
    for field in LEDGER.fields:
        if field.name == "event_id":
            cols.append(event_id.cast("string").alias("event_id"))
        elif field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def not_held(batch: DataFrame, id_col: str, stored: DataFrame) -> DataFrame:
    """Deliveries whose id the ledger does not hold as an event_id."""
    ids = materialize(batch.select(F.col(id_col).cast("string").alias("event_id")).distinct(), "batch_ids")
    held = ledger.held_among(stored.select("event_id"), ids).select(F.col("event_id").alias("_held"))
    return batch.join(held, F.col(id_col).cast("string") == F.col("_held"), "left_anti")


def _not_added(rows: DataFrame, id_col: str, table: GrowingLedger, run: int) -> DataFrame:
    """Rows whose event no earlier run has added."""
    event = F.concat(F.lit("event|"), F.col(id_col).cast("string"))
    held = table.held(materialize(rows.select(event.alias("_event")).distinct(), "batch_ids"), run)
    return rows.withColumn("_event", event).join(held, "_event", "left_anti").drop("_event")


def append_subscription_webhooks(table: GrowingLedger, webhooks: DataFrame, rules: DataFrame, run: int, seen_again: bool = True) -> None:
    """Ingest landed subscription webhooks into the ledger as run number `run`.

    Webhooks whose rows an earlier run added are skipped, also those without a dedupe key. Where the input never
    holds a webhook of an earlier run again, `seen_again=False` saves looking for them.
    """
    candidates = materialize(ledger.subscription_candidates(webhooks, rules), "candidates")
    if seen_again:
        candidates = _not_added(candidates, "event_id", table, run)
    kept = materialize(ledger.first_arrivals(candidates, lambda keys: table.held(keys, run), "event_id"), "kept")
    states = table.states_of(kept, run)
    rows = ledger.enrich_from_states(kept, states, lambda: table.rows(before=run), "event_id")
    table.add(as_ledger_rows(rows, F.col("event_id")), run, states)


def append_billing_envelopes(table: GrowingLedger, envelopes: DataFrame, invoices: DataFrame, products: DataFrame, rules: DataFrame,
                             run: int) -> None:
    """Ingest landed billing envelopes into the ledger as run number `run`.

    A refund whose invoice is not known yet gets the attributes of its charge, and waits. The run that finds
    the invoice writes it anew, with the totals of the subscriptions it moves between.
    """
    candidates = materialize(ledger.billing_candidates(envelopes, invoices, products, rules), "candidates")
    kept = materialize(ledger.first_arrivals(candidates, lambda keys: table.held(keys, run), "envelope_id"), "kept")
    settled = _settled_refunds(table, invoices, products, rules, run)
    _write_waiting(table, envelopes, kept, invoices, run)
    new = _unflagged(as_ledger_rows(kept, F.col("envelope_id")))
    if settled is None:
        states, old, known = table.states_of(new, run), None, lambda: table.rows(before=run)
    else:
        new, states, old = _with_settled(table, new, settled, run)
        known = lambda: table.rows(before=run).join(old.select("event_id"), "event_id", "left_anti")
    rows = ledger.enrich_from_states(new, states, known, "_rid").withColumn("recovered_from_billing", F.lit(False))
    table.add(as_ledger_rows(rows, F.col("event_id")), run, states, old)


def _unflagged(rows: DataFrame) -> DataFrame:
    """Billing rows in the ledger's columns without flags and totals, with an id of their delivery."""
    delivery = F.concat_ws("@", "event_id", F.col("received_at").cast("string"))
    return rows.select(*LEDGER.names).drop("recovered_from_billing", "lifetime_spend", "lifetime_payments").withColumn("_rid", delivery)


def _known_invoices(invoices: DataFrame, refunds: DataFrame) -> DataFrame:
    """Ids of the invoices that refund envelopes name and the table of invoices has, as `_invoice`."""
    named = materialize(refunds.select(F.col("data.object.invoice").alias("_invoice")).distinct(), "named_invoices")
    return ledger.held_among(invoices.select(F.col("id").alias("_invoice")), named)


def _write_waiting(table: GrowingLedger, envelopes: DataFrame, kept: DataFrame, invoices: DataFrame, run: int) -> None:
    """Keep the envelopes of this run's refunds that name an unknown invoice."""
    refunds = kept.where(F.col("transaction_type") == "refund").select(F.col("envelope_id").alias("id"), "received_at")
    named = envelopes.join(refunds, ["id", "received_at"], "left_semi").where(nonempty(F.col("data.object.invoice")).isNotNull())
    named = materialize(named.select(*BILLING_EVENTS.names), "refunds")
    unknown = named.withColumn("_invoice", F.col("data.object.invoice")).join(_known_invoices(invoices, named), "_invoice", "left_anti")
    unknown.drop("_invoice").dropDuplicates(["id"]).write.mode("overwrite").parquet(f"{table.added}/waiting/source={table.source}/run={run}")


def _settled_refunds(table: GrowingLedger, invoices: DataFrame, products: DataFrame, rules: DataFrame, run: int) -> DataFrame | None:
    """New versions of refunds that waited for an invoice which is known now, in the ledger's columns; None if nothing waits."""
    schema = T.StructType([*BILLING_EVENTS.fields, T.StructField("source", T.StringType()), T.StructField("run", T.IntegerType())])
    waiting = read_if_exists(table.spark, f"{table.added}/waiting", schema)
    if waiting is None:
        return None
    waiting = waiting.where((F.col("source") == table.source) & (F.col("run") < run)).drop("source", "run")
    replaced = table.replaced(run)
    if replaced is not None:
        waiting = waiting.join(replaced.where("settled").select(F.col("event_id").alias("id")), "id", "left_anti")
    waiting = materialize(waiting, "waiting")
    if waiting.isEmpty():
        return None
    due = waiting.withColumn("_invoice", F.col("data.object.invoice")).join(_known_invoices(invoices, waiting), "_invoice", "left_semi")
    rows = ledger.billing_candidates(due.drop("_invoice"), invoices, products, rules)
    return materialize(as_ledger_rows(rows, F.col("envelope_id")), "settled")


def _with_settled(table: GrowingLedger, new: DataFrame, settled: DataFrame, run: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """A run's new rows with those it writes anew, the states before them, and the old versions.

    All rows that earlier runs added to the touched subscriptions are written anew, since their totals may change.
    """
    earlier = table.added_rows(run).select(*LEDGER.names)
    ids = settled.select("event_id")
    touched = earlier.join(ids, "event_id", "left_semi").select(*ledger.SUBSCRIPTION)
    touched = materialize(touched.unionByName(settled.select(*ledger.SUBSCRIPTION)).distinct(), "touched")
    old = earlier.join(touched, ledger.SUBSCRIPTION, "left_semi").join(ids.withColumn("settled", F.lit(True)), "event_id", "left")
    old = materialize(old.withColumn("settled", F.coalesce("settled", F.lit(False))), "old_versions")
    again = _unflagged(old.where(~F.col("settled")).unionByName(settled, allowMissingColumns=True))
    states = table.states_of(new.join(touched, ledger.SUBSCRIPTION, "left_anti"), run).unionByName(table.states_of(touched, 1))
    return materialize(new.unionByName(again), "new_versions"), states, old


def backfill_store_history(spark: SparkSession, base: str, table: GrowingLedger, run: int) -> DataFrame:
    """Add the revenue log's events whose webhook never arrived to the ledger; returns the added rows."""
    configure(spark)
    t = Tables(spark, base)
    rows = materialize(
        ledger.missing_store_events(t.revenue_events, t.sub_webhooks, table.rows(before=run), t.apps), "store_history"
    )
    # The log numbers its events on its own, so their ids get a prefix in the ledger.
    table.add(as_ledger_rows(rows, F.concat(F.lit("history:"), F.col("event_id"))), run)
    return rows


def ingest_webhooks(spark: SparkSession, base: str, ledger_path: str, rejects_dir: str | None = None) -> Ingest:
    """Append the new ledger rows of landed subscription webhooks and billing envelopes to the ledger.

    Dedupe and the history windows compare against the stored ledger at `ledger_path`.
    Appended rows carry the webhook event id (or envelope id) as their event_id,
    and deliveries whose id is already stored are skipped, so a rerun appends
    nothing, also for rows without a dedupe key. New rows are materialised in the
    run folder before the append, so the returned frames describe this run.
    """
    configure(spark)
    t = Tables(spark, base)
    stored = spark.read.schema(LEDGER).parquet(ledger_path)
    webhooks = not_held(t.sub_webhooks, "event_id", stored)
    envelopes = not_held(t.billing_events, "id", stored)
    sub_new = ledger.subscription_webhook_ingest(webhooks, stored, t.label_rules)
    bill_new = ledger.billing_webhook_ingest(envelopes, t.invoices, t.products, t.label_rules, stored).withColumn(
        "recovered_from_billing", F.lit(False)
    )
    folder = run_dir(spark, "ingest")
    sub_new.write.parquet(f"{folder}/sub")
    bill_new.write.parquet(f"{folder}/billing")
    sub_rows = spark.read.parquet(f"{folder}/sub")
    bill_rows = spark.read.parquet(f"{folder}/billing")
    append_rows(
        as_ledger_rows(sub_rows, F.col("event_id")).unionByName(as_ledger_rows(bill_rows, F.col("envelope_id"))),
        ledger_path,
    )
    sub_rejects = ledger.subscription_webhook_rejects(t.sub_webhooks, stored, t.label_rules)
    bill_rejects = ledger.billing_webhook_rejects(t.billing_events, t.invoices, t.products, t.label_rules, stored)
    if rejects_dir:
        replace_table(sub_rejects, f"{rejects_dir.rstrip('/')}/sub")
        replace_table(bill_rejects, f"{rejects_dir.rstrip('/')}/billing")
    return Ingest(sub_rows, bill_rows, sub_rejects, bill_rejects)


# Ledger repairs


def repair_duplicates(spark: SparkSession, ledger_path: str, out_path: str) -> DataFrame:
    """Write the ledger without doubled events and stale totals as a new table; returns it with `changed` per row.

    The input ledger is only read. Repairing the result again changes nothing.
    """
    configure(spark)
    repaired = materialize(ledger.duplicate_repair(spark.read.schema(LEDGER).parquet(ledger_path)), "repaired")
    replace_table(repaired.drop("changed"), out_path)
    return repaired


def repair_legacy_ledger(spark: SparkSession, base: str, ledger_path: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the repaired ledger as a new table at `out_path` and return it with the action counts.

    The input ledger is only read. Counts are taken from the same read as the repair.
    """
    configure(spark)
    t = Tables(spark, base)
    current = spark.read.schema(LEDGER).parquet(ledger_path)
    counts = ledger.legacy_repair_counts(current, t.label_rules)
    folder = run_dir(spark, "repair")
    counts.write.parquet(f"{folder}/counts")
    replace_table(ledger.legacy_ledger_repair(current, t.label_rules), out_path)
    return spark.read.parquet(out_path), spark.read.parquet(f"{folder}/counts")
