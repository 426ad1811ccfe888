"""Renewal survival, earned revenue, returns of paid installs and ledger repair against plain Python over the stored tables."""

import json
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from revlens import config, reports
from revlens.operators import roas
from revlens.operators.retention import churn_risk
from revlens.sources import Tables

PAID_NAMES = {"initial_purchase", "renewal", "non_renewing_purchase", "product_change"}
AS_OF = datetime(2024, 7, 1, 12)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def events(spark, folder):
    """Production events, exact repeats once; times are UTC."""
    rows = Tables(spark, folder).revenue_events.where("not is_sandbox").distinct().toArrow().to_pylist()
    for r in rows:
        r |= {k: v.astimezone(timezone.utc).replace(tzinfo=None) for k, v in r.items() if isinstance(v, datetime)}
        r["paid"] = r["name"] in PAID_NAMES and not r["is_refund"] and r["proceeds"] > 0
    return rows


def found(df, *key):
    return {tuple(r[k] for k in key): tuple(v for n, v in r.asDict().items() if n not in key) for r in df.collect()}


def test_renewal_survival(spark, folder, events):
    subs = defaultdict(list)
    for r in sorted(events, key=lambda r: (r["purchased_at"], r["event_id"])):
        if r["otid"] and r["name"] in PAID_NAMES:
            subs[r["app_id"], r["otid"]].append(r)
    due, renewed = defaultdict(int), defaultdict(int)
    for (app, _), rows in subs.items():
        product = rows[0]["product_id"].lower()
        plan = "annual" if "annual" in product or "year" in product else "weekly"
        paid = [r for r in rows if r["paid"]]
        for k in range(1, len(paid)):
            due[app, plan, k] += 1
            renewed[app, plan, k] += 1
        if paid and paid[-1]["expiration_at"] and paid[-1]["expiration_at"] <= AS_OF:
            due[app, plan, len(paid)] += 1
    got = found(reports.renewal_survival(spark, folder), "app_id", "plan", "renewal")
    assert {k: v[:2] for k, v in got.items()} == {k: (n, renewed[k]) for k, n in due.items()}
    for (app, plan, k), (_, _, share) in got.items():
        exact = Fraction(1)
        for j in range(1, k + 1):
            exact *= Fraction(renewed[app, plan, j], due[app, plan, j]) if (app, plan, j) in due else 1
        assert abs(share - float(exact)) < 1e-12


def months(first: date, last: date) -> list[date]:
    return [date(first.year + k // 12, k % 12 + 1, 1) for k in range(first.month - 1, (last.year - first.year) * 12 + last.month)]


def test_earned_revenue(spark, folder, events):
    last = date(2024, 6, 1)
    rows = [r for r in events if r["otid"]]
    refunds = defaultdict(list)
    for r in rows:
        if r["is_refund"]:
            refunds[r["app_id"], r["otid"], r["purchased_at"]].append(r["ts"])
    sums = defaultdict(lambda: defaultdict(lambda: [Fraction(0)] * 3))  # received, refunded, earned up to the month's end
    firsts = {}
    for r in rows:
        at = r["ts"] if r["is_refund"] else r["purchased_at"]
        if r["is_refund"] or r["paid"]:
            firsts[r["app_id"]] = min(firsts.get(r["app_id"], last + timedelta(60)), at.date().replace(day=1))
    for app in [a for a, m in firsts.items() if m <= last]:
        for month in months(firsts[app], last):
            end = datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
            total = [Fraction(0)] * 3
            for r in (r for r in rows if r["app_id"] == app):
                if r["is_refund"] and r["ts"] < end:
                    total[1] += Fraction(abs(r["proceeds"]))
                if r["paid"] and r["purchased_at"] < end:
                    start, stop = r["purchased_at"], r["expiration_at"]
                    total[0] += Fraction(r["proceeds"])
                    back = refunds.get((app, r["otid"], start))
                    whole = not stop or stop <= end or stop <= start or (back and max(min(back), start) < end)
                    total[2] += Fraction(r["proceeds"]) * (1 if whole else Fraction((end - start) // timedelta(microseconds=1), (stop - start) // timedelta(microseconds=1)))
            sums[app][month] = total
    got = found(reports.earned_revenue_monthly(spark, folder), "app_id", "month")
    assert set(got) == {(app, month) for app, by_month in sums.items() for month in by_month}
    for app, by_month in sums.items():
        before = [Fraction(0)] * 3
        for month, total in by_month.items():
            received, refunded, gross = (a - b for a, b in zip(total, before, strict=True))
            expected = received, refunded, gross - refunded, total[0] - total[2]
            assert all(abs(Fraction(g) - e) <= Fraction(5001, 10**6) for g, e in zip(got[app, month], expected, strict=True)), (app, month)
            before = total


def test_paid_install_return(spark, folder):
    t = Tables(spark, folder)
    installs = {}
    for r in t.app_events.where("name = 'app_install' and not is_sandbox").toArrow().to_pylist():
        read = lambda text: json.loads(text) if text else {}
        user = read(r["meta"]).get("appUserId")
        if user:
            key = r["app_id"], user
            installs[key] = min(installs.get(key, (datetime.max.replace(tzinfo=timezone.utc), 0, 0)), (r["ts"], r["event_id"], read(r["props"]).get("source") or ""))
    nets = defaultdict(Decimal)
    for r in t.revenue_events.where("not is_sandbox").distinct().toArrow().to_pylist():
        sign = -abs(r["proceeds"]) if r["is_refund"] else r["proceeds"] if r["name"] in PAID_NAMES else 0
        nets[r["app_id"], r["user_id"]] += sign
    expected = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0), Decimal(0)])
    for (app, user), (at, _, source) in installs.items():
        row = expected[app, at.astimezone(ZoneInfo("America/New_York")).date().replace(day=1)]
        side = source != "paid"
        row[side] += 1
        row[2 + side] += nets[app, user]
    for r in reports.spend_rollup(spark, folder).where("geo = 'all' and spend_usd > 0").collect():
        expected[r["app_id"], r["date"].replace(day=1)][4] += r["spend_usd"]
    got = found(reports.paid_install_return(spark, folder), "app_id", "month")
    assert {k: list(v[:5]) for k, v in got.items()} == dict(expected)
    assert all(v[5] == (None if not v[4] else pytest.approx(100 * float(v[2]) / float(v[4]))) for v in got.values())


def test_duplicate_repair(spark, folder):
    rows = Tables(spark, folder).ledger.toArrow().to_pylist()
    kept, seen = [], set()
    for r in sorted(rows, key=lambda r: (r["received_at"], r["event_id"])):
        key = (r["stripe_dedupe_key"], r["transaction_type"]) if r["stripe_dedupe_key"] else None
        if key is None and r["original_transaction_id"] and r["purchased_at_ms"] is not None:
            key = r["original_transaction_id"], r["transaction_type"], r["purchased_at_ms"]
        if key is None or key not in seen:
            seen.add(key)
            kept.append(r)
    history, expected = defaultdict(list), {}
    for r in kept:
        before = history[r["original_transaction_id"], r["is_sandbox"]]
        before.append(r)
        paid = r["transaction_type"] in config.PAID_TYPES and r["original_transaction_id"]
        spend = payments = None
        if paid:
            sales = [h["price"] for h in before if h["transaction_type"] in config.PAID_TYPES]
            back = [abs(h["price"]) for h in before if h["transaction_type"] == "refund"]
            spend, payments = (sum(sales) - sum(back)).quantize(Decimal("0.01"), ROUND_HALF_UP), len(sales)
        flag = r["recovered_from_billing"]
        if r["transaction_type"] == "renewal":
            earlier = [h for h in before if h["received_at"] < r["received_at"]]
            anchors = [h["received_at"] for h in earlier if h["transaction_type"] in ("renewal", "new_subscription", "trial_to_paid")]
            issues = [h["received_at"] for h in earlier if h["transaction_type"] == "billing_issue"]
            flag = bool(r["original_transaction_id"] and r["store"].upper() != "STRIPE" and issues and (not anchors or max(issues) > max(anchors)))
        same = (flag, spend, payments) == (r["recovered_from_billing"], r["lifetime_spend"], r["lifetime_payments"])
        expected[r["event_id"],] = flag, spend, payments, not same
    got = found(reports.ledger_duplicate_repair(spark, folder), "event_id")
    assert {k: v[3:] for k, v in got.items()} == expected
    assert len(kept) < len(rows)


def test_churn_risk_ignores_what_came_later(spark, sf001):
    events = Tables(spark, sf001).revenue_events
    risk = lambda df: {(r["app_id"], r["otid"]): round(r["risk"], 12) for r in churn_risk(df).collect()}
    whole = risk(events)
    assert whole == risk(events.union(events).where("ts < timestamp '2024-06-01 00:00:00'")) and all(0 <= r <= 1 for r in whole.values())


def test_projection_of_known_survival(spark):
    """Made-up cohorts. A tenth stops at each of two renewals, later ones lose the usual 10 %: 0.9 + 0.81 + 0.729 payments."""
    day = config.Params().today
    proas = spark.createDataFrame(
        [(1, "all", day, 100, 10, 0, 0, Decimal(500), Decimal(0), 10, Decimal(4), Decimal(1000)),
         (2, "all", day - timedelta(7), 10, 10, 4, 2, Decimal(0), Decimal(80), 0, Decimal(0), None)],
        "app_id long, geo string, cohort_day date, weekly_subs long, weekly_alive long, annual_subs long, annual_on long, "
        "net_total decimal(18,6), net_annual decimal(18,6), price_n long, price_mean decimal(18,3), spend decimal(18,2)",
    )
    estimate = spark.createDataFrame([(2, "all", Decimal(2))], "app_id long, geo string, value decimal(18,3)")
    survival = spark.createDataFrame(
        [(1, "weekly", 1, 100, 90), (1, "weekly", 2, 50, 45), (2, "weekly", 1, 10, 1), (2, "weekly", 2, 10, 5), (2, "annual", 1, 10, 4)],
        "app_id long, plan string, renewal int, due long, renewed long",
    )
    got = found(roas.roas_projection(proas, estimate, survival, horizon_weeks=3).select("app_id", "projected_net", "projected_roas_pct"), "app_id")
    assert got[1,] == (Decimal("597.56"), 59.8)  # 500 + 10 x 4 x 2.439
    usual = (0.1 * 0.5) ** 0.5  # after the first renewal half go on once, then the usual share
    expected = 10 * 2 * (0.5 + 0.5 * usual + 0.5 * usual**2) + 2 * 20 * 0.4
    assert got[2,] == (Decimal(str(round(expected, 2))), None)
