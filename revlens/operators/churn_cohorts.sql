-- Weekly start cohorts per app and plan (and all plans) with maturity-gated churn shares by age bucket.
WITH ev AS (
    SELECT DISTINCT * FROM revenue_events
    WHERE NOT is_sandbox AND otid IS NOT NULL AND otid <> ''
),
firsts AS (
    SELECT app_id, otid, purchased_at, product_id,
           row_number() OVER (PARTITION BY app_id, otid ORDER BY purchased_at, event_id) AS rn
    FROM ev WHERE name = 'initial_purchase'
),
starts AS (
    SELECT app_id, otid, CAST(timezone('UTC', purchased_at) AS DATE) AS start_day,
           CASE WHEN lower(product_id) LIKE '%annual%' OR lower(product_id) LIKE '%year%'
                THEN 'annual' ELSE 'weekly' END AS plan
    FROM firsts WHERE rn = 1
),
leave AS (
    SELECT app_id, otid, min(ts) AS leave_at
    FROM ev WHERE name IN ('cancellation', 'billing_issue') GROUP BY app_id, otid
),
lost AS (
    SELECT l.app_id, l.otid, l.leave_at
    FROM leave l
    WHERE NOT EXISTS (
        SELECT 1 FROM ev r
        WHERE r.app_id = l.app_id AND r.otid = l.otid AND r.name = 'renewal'
          AND NOT r.is_refund AND r.price > 0
          AND epoch(date_trunc('second', r.ts)) > epoch(date_trunc('second', l.leave_at))
    )
),
subs AS (
    SELECT s.app_id, s.plan, s.start_day,
           CAST(date_trunc('week', s.start_day) AS DATE) AS week,
           CAST(timezone('UTC', l.leave_at) AS DATE) - s.start_day AS age
    FROM starts s LEFT JOIN lost l USING (app_id, otid)
    WHERE s.start_day >= DATE '2024-07-01' - 98
),
sliced AS (
    SELECT app_id, plan, week, age FROM subs
    UNION ALL
    SELECT app_id, 'all', week, age FROM subs
),
agg AS (
    SELECT app_id, plan, week, count(*) AS size,
           CAST(DATE '2024-07-01' - week AS INTEGER) AS cohort_age,
           count(*) FILTER (WHERE age = 0) AS n0,
           count(*) FILTER (WHERE age BETWEEN 1 AND 7) AS n1,
           count(*) FILTER (WHERE age BETWEEN 8 AND 30) AS n8,
           count(*) FILTER (WHERE age > 30) AS n30
    FROM sliced GROUP BY app_id, plan, week
)
SELECT app_id, plan, week, size, cohort_age,
       CASE WHEN cohort_age >= 0 THEN CAST(round(CAST(100 * n0 AS DECIMAL(38, 10)) / size, 1) AS DOUBLE) END AS d0,
       CASE WHEN cohort_age >= 1 THEN CAST(round(CAST(100 * n1 AS DECIMAL(38, 10)) / size, 1) AS DOUBLE) END AS d1_7,
       CASE WHEN cohort_age >= 8 THEN CAST(round(CAST(100 * n8 AS DECIMAL(38, 10)) / size, 1) AS DOUBLE) END AS d8_30,
       CASE WHEN cohort_age >= 30 THEN CAST(round(CAST(100 * n30 AS DECIMAL(38, 10)) / size, 1) AS DOUBLE) END AS d30plus,
       cohort_age >= 1 AS d0_mature, cohort_age >= 8 AS d1_7_mature,
       cohort_age >= 31 AS d8_30_mature, cohort_age >= 45 AS d30plus_mature
FROM agg
