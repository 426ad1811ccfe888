"""Facts kept up by runs over new events equal those of the whole log."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from revlens import config, reports
from revlens.operators import subscriptions
from revlens.plans import growing_log, jobs
from revlens.plans.growing_log import GrowingLog
from revlens.sources import Tables

from compare import same_rows


@pytest.fixture
def log(spark, tmp_path):
    return GrowingLog(spark, str(tmp_path / "log"))


def whole_facts(events):
    return subscriptions.subscription_facts(subscriptions.unique_events(events))


def test_facts_merge_whatever_the_order_and_repeats(spark, odd, log, monkeypatch):
    """Parts cut across subscriptions arrive in no order, and each run repeats events of the one before."""
    monkeypatch.setattr(growing_log, "FOLD_RUNS", 2)
    events = Tables(spark, odd).revenue_events
    part = F.pmod(F.xxhash64("event_id"), F.lit(5))
    for run in range(1, 6):
        log.add(events.where(part.isin(run - 1, run - 2)), run)
    whole = whole_facts(events)
    ok, why = same_rows(log.facts(5).select(whole.columns).collect(), whole.collect())
    assert ok, why
    assert log.events(5).count() == subscriptions.production_events(events).count()
    some = whole_facts(events.where(part < 3))
    ok, why = same_rows(log.facts(3).select(some.columns).collect(), some.collect())
    assert ok, why


def test_a_repeated_run_and_one_without_events_change_nothing(spark, odd, log):
    events = Tables(spark, odd).revenue_events
    log.add(events, 1)
    before = log.facts(1).collect()
    log.add(events, 1)
    log.add(events, 2)
    log.add(events.limit(0), 3)
    ok, why = same_rows(log.facts(3).collect(), before)
    assert ok, why
    assert log.events(3).where("run > 1").isEmpty()


def test_late_refund_reaches_the_stored_facts(spark, odd, log):
    events = Tables(spark, odd).revenue_events
    sale = subscriptions.unique_events(events).where("name = 'renewal' and proceeds > 0 and not is_refund").orderBy("ts").limit(1)
    key = sale.select("app_id", "otid").first()
    # A refund made up for the test: a copy of the sale, half a year later.
    refund = events.join(sale.select("event_id"), "event_id").limit(1).withColumns({
        "event_id": F.lit(10**12), "is_refund": F.lit(True), "ts": F.col("ts") + F.expr("interval 180 days"),
    }).select(events.columns)
    log.add(events, 1)
    log.add(refund, 2)
    mine = (F.col("app_id") == key["app_id"]) & (F.col("otid") == key["otid"])
    whole = whole_facts(events.unionByName(refund))
    assert log.facts(2).where(mine).select(whole.columns).collect() == whole.where(mine).collect()
    assert log.facts(1).where(mine).first()["refund_proceeds"] != log.facts(2).where(mine).first()["refund_proceeds"]


def test_refresh_with_new_events_equals_a_full_one(spark, sf001, tmp_path, log):
    events = Tables(spark, sf001).revenue_events
    cut = config.AS_OF - timedelta(days=20)
    log.add(events.where(F.col("ts") < F.lit(cut)), 1)
    recent = events.where(F.col("ts") >= F.lit(cut - timedelta(days=3)))
    status = jobs.refresh_with_new_events(spark, sf001, log, recent, 2, str(tmp_path / "tables")).collect()
    assert all(r["ok"] for r in status)
    for name in ("churn_cohorts", "refund_cohorts", "retention_cohorts", "roas_cohorts", "proas_inputs", "weekly_proceeds_estimate"):
        ok, why = same_rows(spark.read.parquet(str(tmp_path / "tables" / name)).collect(), getattr(reports, name)(spark, sf001).collect())
        assert ok, f"{name}: {why}"
