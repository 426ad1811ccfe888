-- Weekly start cohorts per app and plan (and all plans): shares of subscriptions and gross dollars refunded by age of the first refund.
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
per_sub AS (
    SELECT app_id, otid,
           coalesce(sum(price) FILTER (WHERE name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'product_change')
                                       AND NOT is_refund AND price > 0), 0) AS gross,
           -sum(price) FILTER (WHERE is_refund) AS amount,
           min(ts) FILTER (WHERE is_refund) AS first_refund_at
    FROM ev GROUP BY app_id, otid
),
subs AS (
    SELECT s.app_id, s.plan, CAST(date_trunc('week', s.start_day) AS DATE) AS week, p.gross, p.amount,
           CAST(timezone('UTC', p.first_refund_at) AS DATE) - s.start_day AS age
    FROM starts s JOIN per_sub p USING (app_id, otid)
    WHERE s.start_day >= DATE '2024-07-01' - 98
),
sliced AS (
    SELECT app_id, plan, week, gross, amount, age FROM subs
    UNION ALL
    SELECT app_id, 'all', week, gross, amount, age FROM subs
),
agg AS (
    SELECT app_id, plan, week, count(*) AS size, CAST(sum(gross) AS DECIMAL(18, 6)) AS gross,
           CAST(DATE '2024-07-01' - week AS INTEGER) AS cohort_age,
           count(*) FILTER (WHERE age = 1) AS c1, count(*) FILTER (WHERE age BETWEEN 2 AND 7) AS c2,
           count(*) FILTER (WHERE age BETWEEN 8 AND 30) AS c8, count(*) FILTER (WHERE age > 30) AS c30,
           coalesce(sum(amount) FILTER (WHERE age = 1), 0) AS a1,
           coalesce(sum(amount) FILTER (WHERE age BETWEEN 2 AND 7), 0) AS a2,
           coalesce(sum(amount) FILTER (WHERE age BETWEEN 8 AND 30), 0) AS a8,
           coalesce(sum(amount) FILTER (WHERE age > 30), 0) AS a30
    FROM sliced GROUP BY app_id, plan, week
)
SELECT app_id, plan, week, size, gross, cohort_age,
       CASE WHEN cohort_age >= 1 THEN CAST(round(100.0 * c1 / size, 1) AS DOUBLE) END AS n_d1,
       CASE WHEN cohort_age >= 2 THEN CAST(round(100.0 * c2 / size, 1) AS DOUBLE) END AS n_d2_7,
       CASE WHEN cohort_age >= 8 THEN CAST(round(100.0 * c8 / size, 1) AS DOUBLE) END AS n_d8_30,
       CASE WHEN cohort_age >= 30 THEN CAST(round(100.0 * c30 / size, 1) AS DOUBLE) END AS n_d30plus,
       CASE WHEN cohort_age >= 1 THEN CASE WHEN gross = 0 THEN 0.0 ELSE CAST(round(100.0 * a1 / gross, 1) AS DOUBLE) END END AS usd_d1,
       CASE WHEN cohort_age >= 2 THEN CASE WHEN gross = 0 THEN 0.0 ELSE CAST(round(100.0 * a2 / gross, 1) AS DOUBLE) END END AS usd_d2_7,
       CASE WHEN cohort_age >= 8 THEN CASE WHEN gross = 0 THEN 0.0 ELSE CAST(round(100.0 * a8 / gross, 1) AS DOUBLE) END END AS usd_d8_30,
       CASE WHEN cohort_age >= 30 THEN CASE WHEN gross = 0 THEN 0.0 ELSE CAST(round(100.0 * a30 / gross, 1) AS DOUBLE) END END AS usd_d30plus,
       cohort_age >= 2 AS d1_mature, cohort_age >= 8 AS d2_7_mature,
       cohort_age >= 31 AS d8_30_mature, cohort_age >= 45 AS d30plus_mature
FROM agg
