"""Table-writing jobs: upsert semantics, reruns, dry runs and failure isolation."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from revlens import config, reports
from revlens.operators import mrr
from revlens.plans import jobs, tables
from revlens.sources import Tables

from compare import same_rows

SPEND_COLS = ["app_id", "geo", "date", "app_name", "spend_usd"]


def rows(df, cols):
    return df.select(*cols).collect()


def test_full_spend_reload_from_empty_equals_rollup(spark, sf001, tmp_path):
    table = str(tmp_path / "spend")
    jobs.sync_spend(spark, sf001, table, str(tmp_path / "unmapped"), days=None)
    expected = reports.spend_rollup(spark, sf001)
    ok, why = same_rows(rows(spark.read.parquet(table), SPEND_COLS), rows(expected, SPEND_COLS))
    assert ok, why
    unmapped = spark.read.parquet(str(tmp_path / "unmapped"))
    assert unmapped.count() == reports.unmapped_spend_labels(spark, sf001).count()


def test_spend_window_upsert_keeps_rows_outside_window(spark, sf001, tmp_path):
    table = str(tmp_path / "spend")
    jobs.sync_spend(spark, sf001, table, days=None)
    before = rows(spark.read.parquet(table), SPEND_COLS)
    # Overwrite the stored values with a marker, then reload only the trailing window.
    marked = spark.read.parquet(table).withColumn("spend_usd", F.lit(-1).cast("decimal(18,2)"))
    other = str(tmp_path / "spend_marked")
    marked.write.partitionBy("date").parquet(other)
    jobs.sync_spend(spark, sf001, other)
    after = spark.read.parquet(other)
    last = config.AS_OF.date()
    first = last - timedelta(days=config.SPEND_RELOAD_DAYS - 1)
    in_window = F.col("date").between(F.lit(first), F.lit(last))
    assert after.where(~in_window & (F.col("spend_usd") != -1)).count() == 0
    window_rows = rows(after.where(in_window), SPEND_COLS)
    expected = [r for r in before if first <= r["date"] <= last]
    ok, why = same_rows(window_rows, expected)
    assert ok, why
    assert len(rows(after, SPEND_COLS)) == len(before)


def test_spend_rerun_changes_nothing(spark, sf001, tmp_path):
    table = str(tmp_path / "spend")
    jobs.sync_spend(spark, sf001, table)
    first = rows(spark.read.parquet(table), SPEND_COLS)
    jobs.sync_spend(spark, sf001, table)
    ok, why = same_rows(rows(spark.read.parquet(table), SPEND_COLS), first)
    assert ok, why


def test_mrr_rerun_replaces_overlap_and_keeps_older_days(spark, sf001, tmp_path):
    table = str(tmp_path / "mrr")
    early = config.AS_OF - timedelta(days=3)
    jobs.upsert_portfolio_mrr(spark, sf001, table, early)
    first_days = {r["day"]: r for r in spark.read.parquet(table).collect()}
    jobs.upsert_portfolio_mrr(spark, sf001, table, config.AS_OF)
    stored = {r["day"]: r for r in spark.read.parquet(table).collect()}
    assert len(stored) == 10
    t = Tables(spark, sf001)
    latest = {r["day"]: r for r in mrr.portfolio_mrr(t.app_mrr, t.apps, config.AS_OF).collect()}
    for day, row in stored.items():
        if day in latest:
            assert (row["mrr"], row["apps"]) == (latest[day]["mrr"], latest[day]["apps"])
        else:
            assert (row["mrr"], row["apps"]) == (first_days[day]["mrr"], first_days[day]["apps"])


def copy_ledger(spark, sf001, tmp_path) -> str:
    path = str(tmp_path / "ledger")
    Tables(spark, sf001).ledger.write.parquet(path)
    return path


def test_backfill_dry_run_then_write_then_rerun(spark, sf001, tmp_path):
    path = copy_ledger(spark, sf001, tmp_path)
    dry = jobs.run_backfill(spark, sf001, path, dry_run=True)
    dry_rows = dry.rows.collect()
    dry_counts = dry.counts.first()
    assert spark.read.parquet(path).count() == Tables(spark, sf001).ledger.count()
    wet = jobs.run_backfill(spark, sf001, path)
    ok, why = same_rows(wet.rows.collect(), dry_rows)
    assert ok, why
    assert wet.counts.first() == dry_counts
    assert dry_counts["written"] == len(dry_rows)
    again = jobs.run_backfill(spark, sf001, path)
    counts = again.counts.first()
    assert again.rows.count() == 0
    assert counts["written"] == 0
    assert counts["duplicates"] == dry_counts["written"] + dry_counts["duplicates"]
    assert counts["zero_invoices"] == dry_counts["zero_invoices"]
    appended = spark.read.parquet(path).where(F.col("backfilled") & F.col("event_id").startswith("backfill:"))
    assert appended.count() == len(dry_rows)
    assert appended.where(F.col("store") != "STRIPE").count() == 0


def test_backfill_for_one_app(spark, sf001, tmp_path):
    path = copy_ledger(spark, sf001, tmp_path)
    every = jobs.run_backfill(spark, sf001, path, dry_run=True).rows.collect()
    name = every[0]["app_name"]
    one = jobs.run_backfill(spark, sf001, path, only_app=name.upper(), dry_run=True).rows.collect()
    assert sorted(map(tuple, one)) == sorted(tuple(r) for r in every if r["app_name"].lower() == name.lower())


def test_backfill_since_limits_candidates(spark, sf001, tmp_path):
    path = copy_ledger(spark, sf001, tmp_path)
    since = datetime(2024, 6, 1, tzinfo=timezone.utc)
    recent = jobs.run_backfill(spark, sf001, path, since=since, dry_run=True).rows
    assert recent.where(F.col("received_at") < F.lit(since)).count() == 0


def test_refresh_equals_the_reports_and_isolates_failures(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path / "refresh")
    status = {r["output"]: r for r in jobs.daily_refresh(spark, sf001, out).collect()}
    assert all(r["ok"] and r["all_ok"] for r in status.values())
    for name in ("churn_cohorts", "roas_cohorts", "proas_inputs"):  # spend of all cohort days included
        ok, why = same_rows(spark.read.parquet(f"{out}/{name}").collect(), getattr(reports, name)(spark, sf001).collect())
        assert ok, f"{name}: {why}"
    snapshots = spark.read.parquet(f"{out}/snapshots").groupBy("output").count().collect()
    assert {r["output"] for r in snapshots} == set(jobs.SNAPSHOT_SLICES)

    def broken(*args):
        raise RuntimeError("no churn today")

    monkeypatch.setattr(jobs.cohorts, "churn_cohorts", lambda *a: (_ for _ in ()).throw(RuntimeError("no churn today")))
    monkeypatch.setattr(jobs, "sync_spend", broken)
    failed = {r["output"]: r for r in jobs.daily_refresh(spark, sf001, out).collect()}
    assert failed["spend_sync"]["ok"] is False and failed["churn_cohorts"]["rows"] is None
    assert failed["roas_cohorts"]["ok"] is True and not any(r["all_ok"] for r in failed.values())
    assert spark.read.parquet(f"{out}/churn_cohorts").count() == status["churn_cohorts"]["rows"]
    again = spark.read.parquet(f"{out}/snapshots").groupBy("output").count().collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, snapshots))


def test_upsert_without_rows_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a", 5)], "k int, p string, v int")
    tables.upsert_by_key(spark, path, rows, ["k"], "p")
    tables.upsert_by_key(spark, path, rows.limit(0), ["k"], "p")
    assert spark.read.parquet(path).count() == 1


def test_failed_write_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "t")
    assert tables.replace_table(spark.range(3), path) == 3
    with pytest.raises(Exception, match="broken row"):
        tables.replace_table(spark.range(5).select(F.raise_error(F.lit("broken row"))), path)
    assert spark.read.parquet(path).count() == 3


def test_refresh_rerun_writes_identical_tables(spark, sf001, tmp_path):
    out = str(tmp_path / "refresh")
    jobs.daily_refresh(spark, sf001, out)
    first = spark.read.parquet(f"{out}/roas_cohorts").collect()
    jobs.daily_refresh(spark, sf001, out)
    ok, why = same_rows(spark.read.parquet(f"{out}/roas_cohorts").collect(), first)
    assert ok, why


def test_unified_ledger_has_one_owner_per_sale(spark, sf001, tmp_path):
    merged = jobs.build_unified_ledger(spark, sf001, str(tmp_path / "ledger"))
    t = Tables(spark, sf001)
    assert merged.where(F.col("source") == "stored").count() == t.ledger.count()
    new = merged.where(F.col("source") != "stored")
    assert new.where((F.col("source") == "sub") & (F.upper("store") == "STRIPE")).count() == 0
    assert merged.groupBy("source", "source_id").count().where(F.col("count") > 1).count() == 0


def test_ingest_appends_once(spark, sf001, tmp_path):
    path = copy_ledger(spark, sf001, tmp_path)
    t = Tables(spark, sf001)
    stored = t.ledger.count()
    run = jobs.ingest_webhooks(spark, sf001, path, str(tmp_path / "rejects"))
    sub_cols = ["event_id", "transaction_type", "price", "recovered_from_billing", "lifetime_spend", "lifetime_payments"]
    expected_sub = reports.subscription_webhook_ingest(spark, sf001).select(*sub_cols).collect()
    ok, why = same_rows(run.sub_rows.select(*sub_cols).collect(), expected_sub)
    assert ok, why
    bill_cols = ["envelope_id", "transaction_type", "price", "lifetime_spend", "lifetime_payments"]
    expected_bill = reports.billing_webhook_ingest(spark, sf001).select(*bill_cols).collect()
    ok, why = same_rows(run.billing_rows.select(*bill_cols).collect(), expected_bill)
    assert ok, why
    added = len(expected_sub) + len(expected_bill)
    assert spark.read.parquet(path).count() == stored + added
    again = jobs.ingest_webhooks(spark, sf001, path)
    assert again.sub_rows.count() == 0 and again.billing_rows.count() == 0
    assert spark.read.parquet(path).count() == stored + added
    rejects = spark.read.parquet(str(tmp_path / "rejects" / "sub"))
    assert rejects.count() == reports.subscription_webhook_rejects(spark, sf001).count()


def test_legacy_repair_writes_new_table_and_is_stable(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    source = copy_ledger(spark, sf001, tmp_path)
    repaired, counts = jobs.repair_legacy_ledger(spark, sf001, source, str(tmp_path / "repaired"))
    c = counts.first()
    assert spark.read.parquet(source).count() == t.ledger.count()
    assert repaired.count() == t.ledger.count() - c["deleted"]
    assert repaired.where(F.col("relabeled_from_legacy") & (F.col("store") == "STRIPE")).count() >= c["relabeled"]
    _, second = jobs.repair_legacy_ledger(spark, sf001, str(tmp_path / "repaired"), str(tmp_path / "repaired2"))
    s = second.first()
    assert s["deleted"] == 0 and s["relabeled"] == 0


def test_merge_keeps_rows_and_columns_without_an_update(spark, tmp_path):
    path = str(tmp_path / "wide")
    wide = spark.createDataFrame([(1, "a", 10, "x"), (1, "b", 20, "y"), (2, "a", 30, "z"), (1, None, 5, "n")], "day int, k string, v int, note string")
    wide.write.partitionBy("day").parquet(path)
    updates = spark.createDataFrame([(1, "a", None, True), (1, "c", 3, True), (1, None, 6, True)], "day int, k string, v int, extra boolean")
    tables.upsert_by_key(spark, path, updates, ["day", "k"], "day")
    merged = spark.read.option("mergeSchema", "true").parquet(path).select("day", "k", "v", "note", "extra")
    assert {tuple(r) for r in merged.collect()} == {
        (1, "a", None, "x", True), (1, "b", 20, "y", None), (2, "a", 30, "z", None), (1, "c", 3, None, True), (1, None, 6, "n", True)
    }
