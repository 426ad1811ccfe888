"""Recovery flags and running lifetime spend against a brute-force evaluation, with one hot subscription."""

import random
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from revlens.operators import ledger
from revlens.operators.running import running

PAID = {"renewal", "new_subscription", "trial_to_paid", "one_time_purchase"}
ANCHORS = {"renewal", "new_subscription", "trial_to_paid"}
TYPES = ["renewal", "new_subscription", "trial_to_paid", "one_time_purchase", "refund", "billing_issue",
         "cancellation", "expiration"]
SCHEMA = ("row_id string, is_new boolean, original_transaction_id string, is_sandbox boolean, "
          "received_at timestamp, transaction_type string, price decimal(18,6), store string")


def history_rows(seed: int = 7):
    """Made-up ledger history: one subscription with most rows, small ones, ties, copies and odd rows."""
    rnd = random.Random(seed)
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(3000):
        otid = "hot" if i < 2400 else f"s{i % 40}"
        # Coarse times so many rows share an arrival time.
        at = start + timedelta(minutes=rnd.randrange(0, 500))
        rows.append((f"r{i:05d}", False, otid, rnd.random() < 0.1, at, rnd.choice(TYPES),
                     Decimal(rnd.randrange(-500, 2000)) / 100, rnd.choice(["APP_STORE", "STRIPE", "play_store"])))
    rows += rows[:50]  # exact copies
    rows.append(("blank", False, "", False, start, "renewal", Decimal("1.00"), "APP_STORE"))
    return rows


def contribution(r):
    return r[6] if r[5] in PAID else -abs(r[6]) if r[5] == "refund" else Decimal(0)


def brute_force(rows):
    """Expected (recovered, lifetime_spend, lifetime_payments) values of each row id.

    Exact copies tie in the order; as with any row frame, the first copy counts
    only itself and the second counts both.
    """
    out = {}
    for r in rows:
        rid, _, otid, sandbox, at, ttype, price, store = r
        if otid == "":
            out.setdefault(rid, []).append((False, None, None))
            continue
        same = [h for h in rows if h[2] == otid and h[3] == sandbox]
        earlier = [h for h in same if h[4] < at]
        anchors = [h[4] for h in earlier if h[5] in ANCHORS]
        issues = [h[4] for h in earlier if h[5] == "billing_issue"]
        recovered = (ttype == "renewal" and store.upper() != "STRIPE" and bool(issues)
                     and (not anchors or max(issues) > max(anchors)))
        copies = sum(1 for h in same if (h[4], h[0]) == (at, rid))
        seen = len(out.get(rid, []))
        spend = payments = None
        if ttype in PAID:
            upto = [h for h in same if (h[4], h[0]) <= (at, rid)]
            skip = copies - 1 - seen
            total = sum(contribution(h) for h in upto) - skip * contribution(r)
            spend = total.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            payments = sum(1 for h in upto if h[5] in PAID) - skip
        out.setdefault(rid, []).append((recovered, spend, payments))
    return out


def test_history_flags_match_brute_force(spark):
    rows = history_rows()
    got = ledger.with_history_flags(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = brute_force(rows)
    by_id = {}
    for r in got:
        by_id.setdefault(r["row_id"], []).append((r["recovered_from_billing"], r["lifetime_spend"], r["lifetime_payments"]))
    assert set(by_id) == set(expected)
    for rid, values in expected.items():
        assert sorted(by_id[rid], key=str) == sorted(values, key=str), rid


def test_hot_key_is_spread_over_slices(spark):
    rows = history_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    sliced = running(df, ["original_transaction_id"], ["received_at", "row_id"], sums={"n": F.lit(1)}, slices=8)
    hot = sliced.where(F.col("original_transaction_id") == "hot")
    # Every row's running count equals its position in the order, though the key spans several slices.
    counts = sorted(r["n"] for r in hot.collect())
    assert counts == list(range(1, sum(1 for r in rows if r[2] == "hot") + 1))
    spread = (
        df.repartitionByRange(8, "original_transaction_id", "received_at", "row_id")
        .where(F.col("original_transaction_id") == "hot")
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert spread > 1
