"""Properties of reports whose exact output is not fixed: approximate counts, sparse curves, projections."""

import json
from datetime import date
from decimal import Decimal

from revlens import reports
from revlens.operators import roas
from revlens.plans import jobs
from revlens.sources import Tables


def test_approximate_funnel_is_close_to_exact(spark, sf001):
    key = ("app_id", "day")
    exact = {tuple(r[k] for k in key): r for r in reports.install_funnel(spark, sf001).collect()}
    approx = {tuple(r[k] for k in key): r for r in reports.install_funnel_approx(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        for col in ("new_users", "paywalled_users", "trial_users"):
            assert abs(approx[k][col] - e[col]) <= (0.05 * e[col] if e[col] >= 40 else 2 * (e[col] > 0)), (k, col)


def test_revenue_curve_sums_to_lifetime(spark, sf001):
    lifetime = {(r["app_id"], r["geo"], r["cohort_day"]): r["lifetime"] for r in reports.roas_cohorts(spark, sf001).collect()}
    curves = reports.revenue_curves(spark, sf001).collect()
    assert curves
    for r in curves:
        key = (r["app_id"], r["geo"], r["cohort_day"])
        ages = [e["age"] for e in r["curve"]]
        assert ages == sorted(set(ages))
        assert all(e["net"] != 0 for e in r["curve"])
        total = sum((e["net"] for e in r["curve"]), Decimal(0))
        assert abs(total - lifetime[key]) <= Decimal("0.01") * max(len(r["curve"]), 1), key


def test_projection_never_below_net_to_date(spark, sf001):
    proas = {(r["app_id"], r["geo"], r["cohort_day"]): r["net_total"] for r in reports.proas_inputs(spark, sf001).collect()}
    rows = reports.roas_projection(spark, sf001).collect()
    assert len(rows) == len(proas)
    for r in rows:
        key = (r["app_id"], r["geo"], r["cohort_day"])
        assert r["projected_net"] >= proas[key].quantize(Decimal("0.01")) - Decimal("0.01"), key
        assert r["expected_weeks"] is None or 0 <= r["expected_weeks"] <= 52, key


def test_snapshots_hold_each_slice_in_order(spark, sf001):
    snaps = reports.cohort_snapshot_payloads(spark, sf001).collect()
    churn = reports.churn_cohorts(spark, sf001)
    expected = {(r["app_id"], r["plan"]) for r in churn.select("app_id", "plan").distinct().collect()}
    got = {(r["app_id"], r["slice"]) for r in snaps if r["output"] == "churn_cohorts"}
    assert got == expected
    for r in snaps:
        rows = json.loads(r["payload"])
        assert len(rows) == r["rows"] > 0
        first = jobs.SNAPSHOT_SLICES[r["output"]][1][0]
        if r["output"] == "roas_cohorts":
            assert all({"curve", "break_even_age", "spend"} <= set(row) for row in rows)
        keys = [row[first] for row in rows]
        assert keys == sorted(keys)


def test_reports_on_one_app_equal_their_rows_of_the_full_report(spark, sf001):
    for report in (reports.roas_cohorts, reports.churn_cohorts, reports.trial_kpis):
        every = report(spark, sf001).collect()
        app = next(r["app_id"] for r in every if r["app_id"])
        one = report(spark, Tables(spark, sf001, (app,))).collect()
        assert sorted(map(str, (r for r in one if r["app_id"] == app))) == sorted(str(r) for r in every if r["app_id"] == app)


def test_a_week_breaks_even_on_the_sum_of_its_days(spark):
    days = "app_id long, geo string, cohort_day date"
    spend = spark.sql("""
        SELECT 1L app_id, 'all' geo, DATE(d) cohort_day, CAST(s AS DECIMAL(18,2)) spend
        FROM VALUES ('2024-06-03', 10), ('2024-06-04', 5), ('2024-06-05', NULL), ('2024-06-10', 3) AS t(d, s)""")
    rows = [("2024-06-03", [(0, 4), (1, 3)]), ("2024-06-04", [(0, 2), (2, 7)]), ("2024-06-05", [(0, 100)])]
    curves = spark.createDataFrame(
        [(1, "all", date.fromisoformat(d), [(age, Decimal(net)) for age, net in curve]) for d, curve in rows],
        f"{days}, curve array<struct<age:int,net:decimal(18,2)>>",
    )
    found = {
        grain: {str(r["cohort_day"]): (r["spend"], r["break_even_age"], r["running_net"]) for r in roas.break_even_age(curves, spend, grain).collect()}
        for grain in ("day", "week")
    }
    assert found["day"] == {"2024-06-03": (10, None, None), "2024-06-04": (5, 2, 9), "2024-06-10": (3, None, None)}
    assert found["week"] == {"2024-06-03": (15, 2, 16), "2024-06-10": (3, None, None)}
