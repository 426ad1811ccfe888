"""Reports on subscribers, paywalls, won-back payments and acquisition cost, on small made-up logs with known results."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revlens.config import Params
from revlens.operators import roas, subscribers
from revlens.operators.subscriptions import subscription_facts

SCHEMA = """event_id bigint, app_id bigint, otid string, name string, ts timestamp, purchased_at timestamp,
install_at timestamp, expiration_at timestamp, product_id string, period_type string, paywall_id bigint,
is_trial_conversion boolean, is_refund boolean, is_sandbox boolean, cancel_reason string, price decimal(18,6),
proceeds decimal(18,6), country_code string"""


def at(day: int, hour: int = 12, month: int = 6) -> datetime:
    return datetime(2024, month, day, hour, tzinfo=timezone.utc)


@pytest.fixture
def log(spark):
    def build(*events: dict):
        rows = []
        for i, e in enumerate(events, 1):
            when = e.pop("at")
            row = {
                "event_id": i, "app_id": 1, "otid": "a", "name": "renewal", "ts": when, "purchased_at": when,
                "install_at": None, "expiration_at": None, "product_id": "weekly", "period_type": "NORMAL", "paywall_id": 0,
                "is_trial_conversion": False, "is_refund": False, "is_sandbox": False, "cancel_reason": None,
                "price": Decimal(10), "proceeds": Decimal(7), "country_code": "US",
            } | e
            rows.append(tuple(row.values()))
        return spark.createDataFrame(rows, SCHEMA)

    return build


def test_active_days_merge_overlaps_and_tell_returns_from_starts(log):
    events = log(
        {"at": at(20), "expiration_at": at(22)},
        {"at": at(21), "expiration_at": at(23, 0)},  # overlaps; midnight of the 23rd is not inside
        {"at": at(25), "expiration_at": at(27)},
        {"at": at(24), "otid": "never", "name": "cancellation", "expiration_at": at(29)},
        {"at": at(26), "expiration_at": None},
    )
    rows = subscribers.active_subscribers_daily(events).where("plan = 'all'").orderBy("day").collect()
    assert [r["day"].day for r in rows] == list(range(20, 31))
    assert [r["active"] for r in rows] == [1, 1, 0, 0, 0, 1, 1, 0, 0, 0, 0]
    assert [r["day"].day for r in rows if r["started"]] == [20]
    assert [r["day"].day for r in rows if r["returned"]] == [25]
    assert [r["day"].day for r in rows if r["lapsed"]] == [22, 27]
    annual = subscribers.active_subscribers_daily(events).where("plan = 'annual'")
    assert annual.count() == 11 and annual.agg(F.sum("active")).first()[0] == 0


def test_failures_begin_once_and_the_next_payment_recovers_them(log):
    events = log(
        {"at": at(1, month=5)},
        {"at": at(30, month=5), "name": "billing_issue", "proceeds": Decimal(0)},
        {"at": at(1), "name": "billing_issue", "proceeds": Decimal(0)},  # the same failure
        {"at": at(2)},
        {"at": at(3), "cancel_reason": "BILLING_ERROR"},  # paid and billing: counts as paid
        {"at": at(4), "name": "billing_issue", "proceeds": Decimal(0)},
        {"at": at(5), "otid": "unpaid", "name": "billing_issue", "proceeds": Decimal(0)},
    )
    may, june = subscribers.payment_recovery(events).orderBy("month").collect()
    assert may.asDict() == {"app_id": 1, "month": date(2024, 5, 1), "failures": 1, "recovered": 1, "recovery_rate": 100.0,
                            "recovered_net": Decimal(7), "mean_days": 3.0}
    assert june.asDict() == {"app_id": 1, "month": date(2024, 6, 1), "failures": 2, "recovered": 0, "recovery_rate": 0.0,
                             "recovered_net": Decimal(0), "mean_days": None}


def test_a_subscription_belongs_to_its_first_paywall(log):
    start = {"name": "initial_purchase", "paywall_id": 5}
    events = log(
        {"at": at(1), **start, "period_type": "trial", "proceeds": Decimal(0)},
        {"at": at(8), "is_trial_conversion": True, "paywall_id": 9},
        {"at": at(9), "name": "cancellation", "is_refund": True, "proceeds": Decimal(-2)},
        {"at": at(2), **start, "otid": "b", "period_type": None},
        {"at": at(2), **start, "otid": "no paywall", "paywall_id": 0},
        {"at": at(2), **start, "otid": "sandbox", "is_sandbox": True},
        {"at": at(2), "otid": "no start", "paywall_id": 5},
    )
    (row,) = subscribers.paywall_revenue(events.unionAll(events)).collect()
    assert row.asDict() == {"app_id": 1, "paywall_id": 5, "starts": 2, "trials": 1, "converted": 1, "payers": 2,
                            "refunded": 1, "net": Decimal(12), "net_per_start": 6.0}


def test_acquisition_cost_keeps_days_with_only_spend_or_only_buyers(spark, log):
    events = log(
        {"at": at(1), "name": "initial_purchase"},
        {"at": at(1), "otid": "trial", "name": "initial_purchase", "proceeds": Decimal(0)},
        {"at": at(2), "otid": "c"},
    )
    spend = spark.createDataFrame(
        [(1, "all", date(2024, 6, 1), Decimal(20)), (1, "all", date(2024, 6, 3), Decimal(5)), (1, "all", date(2024, 6, 4), Decimal(0))],
        "app_id bigint, geo string, date date, spend_usd decimal(18,2)",
    )
    rows = roas.acquisition_cost(subscription_facts(events), spend, Params()).where("geo = 'all'").orderBy("day")
    got = [tuple(r)[2:] for r in rows.collect()]
    assert got == [
        (date(2024, 6, 1), Decimal(20), 2, 1, Decimal(7), Decimal(-13), 20.0),
        (date(2024, 6, 2), Decimal(0), 1, 1, Decimal(7), Decimal(7), None),
        (date(2024, 6, 3), Decimal(5), 0, 0, Decimal(0), Decimal(-5), None),
    ]
