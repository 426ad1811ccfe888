"""Named reports over a data folder.

Each function takes a session and the folder holding the stored tables, or a
`Tables` view of some apps, and returns the report as a lazy DataFrame with its published columns. Nothing is
collected; the caller decides whether to show, write or count it.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.exprs import ts_lit
from revlens.operators import billing, cohorts, earnings, kpis, ledger, retention, roas, spend, subscribers, subscriptions
from revlens.plans import jobs
from revlens.plans.growing_ledger import GrowingLedger
from revlens.plans.growing_log import GrowingLog
from revlens.streaming import ledger_stream
from revlens.session import configure, materialize, run_dir
from revlens.sources import Tables

PARAMS = config.Params()

# Arrival time that divides the landed webhooks between the two runs of the repeated ingest.
FIRST_RUN_UNTIL = datetime(2024, 6, 15, tzinfo=timezone.utc)

# The last month that had ended at the job clock.
LAST_FULL_MONTH = date(2024, 6, 1)


def _tables(spark: SparkSession, base: str | Tables) -> Tables:
    configure(spark)
    return base if isinstance(base, Tables) else Tables(spark, base)


def _facts(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return subscriptions.subscription_facts(subscriptions.unique_events(t.revenue_events))


# Revenue log scans and per-subscription views


def production_revenue_events(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return subscriptions.production_revenue_events(t.revenue_events).select(
        "event_id", "app_id", "otid", "user_id", "name", "ts", "purchased_at", "product_id", "price", "proceeds"
    )


def lifecycle_roles(spark: SparkSession, base: str) -> DataFrame:
    return subscriptions.lifecycle_roles(_tables(spark, base).revenue_events)


def subscription_starts(spark: SparkSession, base: str) -> DataFrame:
    return subscriptions.starts_view(_facts(spark, base))


def lost_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    return subscriptions.lost_view(_facts(spark, base))


def subscription_state(spark: SparkSession, base: str) -> DataFrame:
    return subscriptions.state_view(_facts(spark, base), PARAMS.as_of)


def subscription_economics(spark: SparkSession, base: str) -> DataFrame:
    return subscriptions.economics_view(_facts(spark, base))


def install_cohort_anchors(spark: SparkSession, base: str) -> DataFrame:
    return subscriptions.anchors_view(_facts(spark, base), PARAMS.tz, PARAMS.geos, paying_only=False)


def subscription_churn_age(spark: SparkSession, base: str) -> DataFrame:
    return subscriptions.churn_age_view(_facts(spark, base), PARAMS).select(
        "app_id", "otid", "plan", "first_paid_day", "churn_age", "age_today"
    )


# Cohort reports


def churn_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return cohorts.churn_cohorts(_facts(spark, base), PARAMS)


def refund_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return cohorts.refund_cohorts(_facts(spark, base), PARAMS)


def retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return cohorts.retention_cohorts(_facts(spark, base), PARAMS)


def active_subscribers_daily(spark: SparkSession, base: str) -> DataFrame:
    return subscribers.active_subscribers_daily(subscriptions.unique_events(_tables(spark, base).revenue_events), PARAMS)


def paywall_revenue(spark: SparkSession, base: str) -> DataFrame:
    return subscribers.paywall_revenue(_tables(spark, base).revenue_events)


def payment_recovery(spark: SparkSession, base: str) -> DataFrame:
    return subscribers.payment_recovery(subscriptions.unique_events(_tables(spark, base).revenue_events))


def renewal_survival(spark: SparkSession, base: str) -> DataFrame:
    return retention.renewal_survival(_facts(spark, base), PARAMS)


def churn_risk(spark: SparkSession, base: str) -> DataFrame:
    return retention.churn_risk(_tables(spark, base).revenue_events)


def earned_revenue_monthly(spark: SparkSession, base: str) -> DataFrame:
    return earnings.earned_revenue_monthly(_tables(spark, base).revenue_events, LAST_FULL_MONTH)


# Ad spend


def _spend_lines(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return spend.normalize_spend(spend.spend_report_rows(t.spend_reports), t.label_rules)


def spend_report_rows(spark: SparkSession, base: str) -> DataFrame:
    return spend.spend_report_rows(_tables(spark, base).spend_reports)


def normalize_spend(spark: SparkSession, base: str) -> DataFrame:
    return _spend_lines(spark, base).select("report_id", "line", "app_id", "iso", "date", "cost", "status")


def unmapped_spend_labels(spark: SparkSession, base: str) -> DataFrame:
    return spend.unmapped_spend_labels(_spend_lines(spark, base))


def _spend_rollup(spark: SparkSession, base: str) -> DataFrame:
    return spend.spend_rollup(_spend_lines(spark, base), _tables(spark, base).apps)


def spend_rollup(spark: SparkSession, base: str) -> DataFrame:
    return _spend_rollup(spark, base)


# Install cohorts and return on ad spend


def _revenue(spark: SparkSession, base: str):
    t = _tables(spark, base)
    unique = subscriptions.unique_events(t.revenue_events)
    facts = materialize(subscriptions.subscription_facts(unique), "facts")
    return unique, facts, roas.cohort_revenue_by_age(unique, facts, PARAMS)


def _production(spark: SparkSession, base: str) -> DataFrame:
    return subscriptions.production_events(_tables(spark, base).revenue_events)


def _roas(spark: SparkSession, base: str) -> DataFrame:
    _, facts, revenue = _revenue(spark, base)
    return roas.roas_cohorts(revenue, facts, _spend_rollup(spark, base), PARAMS)


def cohort_revenue_by_age(spark: SparkSession, base: str) -> DataFrame:
    return _revenue(spark, base)[2]


def roas_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return _roas(spark, base)


def acquisition_cost(spark: SparkSession, base: str) -> DataFrame:
    return roas.acquisition_cost(_facts(spark, base), _spend_rollup(spark, base), PARAMS)


def revenue_curves(spark: SparkSession, base: str) -> DataFrame:
    return roas.revenue_curves(_revenue(spark, base)[2], PARAMS)


def break_even_age(spark: SparkSession, base: str) -> DataFrame:
    _, facts, revenue = _revenue(spark, base)
    cohorts_ = roas.roas_cohorts(revenue, facts, _spend_rollup(spark, base), PARAMS)
    return roas.break_even_age(roas.revenue_curves(revenue, PARAMS), cohorts_)


def break_even_by_week(spark: SparkSession, base: str) -> DataFrame:
    """When the revenue of a week's installs covers the week's ad spend."""
    _, facts, revenue = _revenue(spark, base)
    cohorts_ = roas.roas_cohorts(revenue, facts, _spend_rollup(spark, base), PARAMS)
    weeks = roas.break_even_age(roas.revenue_curves(revenue, PARAMS), cohorts_, "week")
    return weeks.withColumnRenamed("cohort_day", "week")


def leading_app_returns(spark: SparkSession, base: str) -> DataFrame:
    """Install-cohort returns of the app with the most proceeds, read from that app's rows only."""
    t = _tables(spark, base)
    earned = subscriptions.unique_events(t.revenue_events).groupBy("app_id").agg(F.sum("proceeds").alias("proceeds"))
    top = earned.orderBy(F.desc("proceeds"), "app_id").first()
    return _roas(spark, Tables(spark, t.base, (top["app_id"],) if top else ()))


def roas_by_period(spark: SparkSession, base: str) -> DataFrame:
    return roas.roas_by_period(_roas(spark, base), PARAMS)


def _proas(spark: SparkSession, base: str) -> DataFrame:
    return roas.proas_inputs(_facts(spark, base), _spend_rollup(spark, base), PARAMS)


def proas_inputs(spark: SparkSession, base: str) -> DataFrame:
    return _proas(spark, base)


def weekly_proceeds_estimate(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return roas.weekly_proceeds_estimate(subscriptions.production_events(t.revenue_events), PARAMS)


def roas_proas_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    _, facts, revenue = _revenue(spark, base)
    spend_ = _spend_rollup(spark, base)
    return roas.roas_proas_reconciliation(
        roas.roas_cohorts(revenue, facts, spend_, PARAMS), roas.proas_inputs(facts, spend_, PARAMS)
    )


def roas_projection(spark: SparkSession, base: str) -> DataFrame:
    facts = materialize(_facts(spark, base), "facts")
    return roas.roas_projection(
        roas.proas_inputs(facts, _spend_rollup(spark, base), PARAMS),
        roas.weekly_proceeds_estimate(_production(spark, base), PARAMS),
        retention.renewal_survival(facts, PARAMS),
        PARAMS,
    )


def paid_install_return(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return roas.paid_install_return(kpis.install_sources(t.app_events), t.revenue_events, _spend_rollup(spark, base), PARAMS.tz)


# Dashboard KPIs


def app_event_fields(spark: SparkSession, base: str) -> DataFrame:
    return kpis.app_event_fields(_tables(spark, base).app_events)


def trial_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return kpis.trial_outcomes(_tables(spark, base).revenue_events, PARAMS.today)


def trial_kpis(spark: SparkSession, base: str) -> DataFrame:
    return kpis.trial_kpis(trial_outcomes(spark, base))


def install_funnel(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return kpis.install_funnel(t.app_events, t.revenue_events, PARAMS.today)


def install_funnel_approx(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return kpis.install_funnel_approx(t.app_events, t.revenue_events, PARAMS.today)


def install_to_paid(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return kpis.install_to_paid(t.app_events, t.revenue_events, PARAMS.today)


def daily_kpi_series(spark: SparkSession, base: str) -> DataFrame:
    return kpis.daily_kpi_series(
        trial_kpis(spark, base), install_funnel(spark, base), install_to_paid(spark, base), PARAMS.today
    )


def kpi_headline(spark: SparkSession, base: str) -> DataFrame:
    return kpis.kpi_headline(daily_kpi_series(spark, base), PARAMS.today)


def user_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    return kpis.user_lifetime_value(_tables(spark, base).app_events)


# Ledger: subscription webhooks


def classify_subscription_events(spark: SparkSession, base: str) -> DataFrame:
    return ledger.classify_subscription_events(_tables(spark, base).sub_webhooks).select("event_id", "type", "transaction_type")


def label_store_apps(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ledger.label_store_apps(t.sub_webhooks, t.label_rules)


def subscription_ledger_rows(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ledger.subscription_ledger_rows(ledger.classify_subscription_events(t.sub_webhooks))


def subscription_webhook_ingest(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ledger.subscription_webhook_ingest(t.sub_webhooks, t.ledger, t.label_rules)


def subscription_webhook_rejects(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ledger.subscription_webhook_rejects(t.sub_webhooks, t.ledger, t.label_rules)


def billing_recovery_flags(spark: SparkSession, base: str) -> DataFrame:
    return ledger.billing_recovery_flags(_tables(spark, base).ledger)


def running_lifetime_spend(spark: SparkSession, base: str) -> DataFrame:
    return ledger.running_lifetime_spend(_tables(spark, base).ledger)


def activity_feed(spark: SparkSession, base: str) -> DataFrame:
    return ledger.activity_feed(_tables(spark, base).ledger)


def activity_history(spark: SparkSession, base: str) -> DataFrame:
    return ledger.activity_history(_tables(spark, base).ledger)


def legacy_ledger_repair(spark: SparkSession, base: str) -> DataFrame:
    """The repaired ledger, written as a new table in the shared folder; the stored ledger is only read."""
    t = _tables(spark, base)
    repaired, _ = jobs.repair_legacy_ledger(spark, base, t.path("ledger"), f"{run_dir(spark, 'legacy_repair')}/ledger")
    return repaired.select("event_id", "app_name", "relabeled_from_legacy", "store", "product_id")


def ledger_duplicate_repair(spark: SparkSession, base: str) -> DataFrame:
    """The ledger without doubled events and stale totals, written as a new table; the stored one is only read."""
    repaired = jobs.repair_duplicates(spark, _tables(spark, base).path("ledger"), f"{run_dir(spark, 'repair')}/ledger")
    return repaired.select(
        "event_id", "transaction_type", "original_transaction_id", "price", "recovered_from_billing",
        F.col("lifetime_spend").cast("decimal(18,2)").alias("lifetime_spend"), "lifetime_payments", "changed",
    )


def legacy_repair_counts(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ledger.legacy_repair_counts(t.ledger, t.label_rules)


# Ledger: web billing


def billing_envelope_routing(spark: SparkSession, base: str) -> DataFrame:
    return billing.route_billing_envelopes(_tables(spark, base).billing_events)


def classify_invoices(spark: SparkSession, base: str) -> DataFrame:
    return billing.classify_invoices(_tables(spark, base).invoices).select("id", "billing_reason", "transaction_type")


LEDGER_PROJECTION = [
    "id", "transaction_type", "price", "currency", "product_id", "app_name", "country_code", "purchased_at_ms",
    "app_user_id", "original_transaction_id", "is_sandbox", "stripe_dedupe_key",
]


def invoice_ledger_rows(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return billing.invoice_ledger_rows(t.invoices, t.products, t.label_rules).select(*LEDGER_PROJECTION)


def charge_ledger_rows(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return billing.charge_ledger_rows(t.charges, t.label_rules).select(*LEDGER_PROJECTION)


def refund_ledger_rows(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return billing.refund_ledger_rows(t.charges, t.invoices, t.products, t.label_rules).select(
        "id", "price", "product_id", "app_name", "purchased_at_ms", "app_user_id", "original_transaction_id",
        "is_sandbox", "stripe_dedupe_key",
    )


def label_billing_apps(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return billing.label_billing_apps(t.invoices, t.charges, t.products, t.label_rules)


def billing_ledger_audit(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return billing.billing_ledger_audit(t.invoices, t.charges, t.products, t.label_rules, t.ledger)


def resolve_billing_identity(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return billing.resolve_billing_identity(t.invoices, t.charges)


def billing_webhook_ingest(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ledger.billing_webhook_ingest(t.billing_events, t.invoices, t.products, t.label_rules, t.ledger).select(
        *ledger.BILLING_INGEST_COLUMNS
    )


def billing_webhook_rejects(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ledger.billing_webhook_rejects(t.billing_events, t.invoices, t.products, t.label_rules, t.ledger)


def dedupe_ledger(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ledger.dedupe_ledger(t.sub_webhooks, t.billing_events, t.invoices, t.products, t.label_rules, t.ledger)


# Portfolio MRR


def portfolio_mrr(spark: SparkSession, base: str) -> DataFrame:
    """The seven trailing days, upserted into a fresh MRR table in the shared folder."""
    return jobs.upsert_portfolio_mrr(spark, base, f"{run_dir(spark, 'portfolio_mrr')}/mrr", PARAMS.as_of)


# Jobs that write tables; each run writes under its own folder in the shared folder.


def spend_sync(spark: SparkSession, base: str) -> DataFrame:
    folder = run_dir(spark, "spend_sync")
    return jobs.sync_spend(spark, base, f"{folder}/spend", f"{folder}/unmapped_spend_labels", PARAMS.as_of)


def _growing_ledger(spark: SparkSession, base: str) -> GrowingLedger:
    return GrowingLedger(spark, _tables(spark, base).path("ledger"), f"{run_dir(spark, 'ledger')}/added")


def subscription_webhook_ingest_append(spark: SparkSession, base: str) -> DataFrame:
    """The ledger after two ingest runs; the second gets all webhooks, those of the first included."""
    t = _tables(spark, base)
    table = _growing_ledger(spark, base)
    early = t.sub_webhooks.where(F.col("received_at") < ts_lit(FIRST_RUN_UNTIL))
    for run, landed in enumerate((early, t.sub_webhooks), 1):
        jobs.append_subscription_webhooks(table, landed, t.label_rules, run)
    return table.rows().select(
        "run", "event_id", "transaction_type", "app_name", "original_transaction_id", "price", "received_at", "is_sandbox",
        "recovered_from_billing", "lifetime_spend", "lifetime_payments",
    )


def store_history_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Rows that the revenue log has and the ledger lacked, added in a fresh folder beside the stored ledger."""
    return jobs.backfill_store_history(spark, base, _growing_ledger(spark, base), run=1)


def unified_ledger_build(spark: SparkSession, base: str) -> DataFrame:
    return jobs.build_unified_ledger(spark, base, f"{run_dir(spark, 'unified_ledger')}/ledger")


def _backfill(spark: SparkSession, base: str) -> jobs.Backfill:
    return jobs.run_backfill(spark, base, _tables(spark, base).path("ledger"), dry_run=True, as_of=PARAMS.as_of)


def billing_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Dry run of the billing backfill against the stored ledger."""
    return _backfill(spark, base).rows


def billing_backfill_counts(spark: SparkSession, base: str) -> DataFrame:
    return _backfill(spark, base).counts


def daily_cohort_refresh(spark: SparkSession, base: str) -> DataFrame:
    return jobs.daily_refresh(spark, base, run_dir(spark, "daily_refresh"), PARAMS.as_of)


def incremental_cohort_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The refresh of a day on which only the log's last days are read; the second run overlaps the first by two days."""
    events = _tables(spark, base).revenue_events
    folder = run_dir(spark, "incremental_refresh")
    log = GrowingLog(spark, f"{folder}/log")
    log.add(events.where(F.col("ts") < ts_lit(FIRST_RUN_UNTIL)), 1)
    recent = events.where(F.col("ts") >= ts_lit(FIRST_RUN_UNTIL - timedelta(days=2)))
    return jobs.refresh_with_new_events(spark, base, log, recent, 2, f"{folder}/tables", PARAMS.as_of)


def cohort_snapshot_payloads(spark: SparkSession, base: str) -> DataFrame:
    return jobs.cohort_snapshots(spark, base, PARAMS.as_of)


# Streaming ingest over the stored webhook tables as landing folders


def _run_streams(spark: SparkSession, base: str) -> tuple[DataFrame, str]:
    t = _tables(spark, base)
    folder = run_dir(spark, "ledger_stream")
    rows = ledger_stream.run_ledger_stream(
        spark, t.path("sub_webhooks"), t.path("billing_events"), ledger_stream.StreamInputs.of(t), f"{folder}/added",
        f"{folder}/checkpoint",
    )
    return rows, f"{folder}/added"


def ledger_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream both landing folders into a ledger that grows beside the stored one; returns the added rows."""
    rows, _ = _run_streams(spark, base)
    return rows.withColumn("lifetime_spend", F.col("lifetime_spend").cast("decimal(18,2)"))


def live_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    _, added = _run_streams(spark, base)
    return ledger_stream.live_daily_revenue(spark, _tables(spark, base).ledger, added)


def _subscription_stream(spark: SparkSession, base: str, landed: str = "sub_webhooks") -> DataFrame:
    t = _tables(spark, base)
    folder = run_dir(spark, "subscription_stream")
    inputs = ledger_stream.StreamInputs.of(t)
    ledger_stream.start_subscription_stream(
        spark, t.path(landed), inputs, f"{folder}/added", f"{folder}/checkpoint"
    ).awaitTermination()
    rows = ledger_stream.streamed_rows(spark, inputs, f"{folder}/added")
    return rows.withColumns({
        "event_id": F.col("event_id").cast("bigint"), "lifetime_spend": F.col("lifetime_spend").cast("decimal(18,2)")
    })


def webhook_stream_dedupe(spark: SparkSession, base: str) -> DataFrame:
    return _subscription_stream(spark, base).select("event_id", "transaction_type")


def stream_lifetime_state(spark: SparkSession, base: str) -> DataFrame:
    return _subscription_stream(spark, base).select(
        "event_id", "transaction_type", "recovered_from_billing", "lifetime_spend", "lifetime_payments"
    )


def ledger_stream_ingest_hot_subscription(spark: SparkSession, base: str) -> DataFrame:
    """The subscription stream over the high-volume landing folder, where one subscription has most events."""
    return _subscription_stream(spark, base, "volume_webhooks").select(
        "event_id", "transaction_type", "original_transaction_id", "is_sandbox", "received_at", "price",
        "recovered_from_billing", "lifetime_spend", "lifetime_payments",
    )
