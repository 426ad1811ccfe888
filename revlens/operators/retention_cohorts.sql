-- Install-day cohorts of paying subscriptions per app and plan: retained and at-risk counts at each milestone.
WITH ev AS (
    SELECT DISTINCT * FROM revenue_events
    WHERE NOT is_sandbox AND otid IS NOT NULL AND otid <> ''
),
roles AS (
    SELECT *,
           coalesce(name IN ('expiration', 'cancellation', 'billing_issue') OR cancel_reason = 'BILLING_ERROR', false) AS loss,
           coalesce(name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'product_change')
                    AND is_refund = false AND proceeds > 0, false) AS paid,
           coalesce(cancel_reason = 'UNSUBSCRIBE', false) AS unsub,
           coalesce(name = 'billing_issue' OR cancel_reason = 'BILLING_ERROR', false) AS billing,
           coalesce(name = 'expiration', false) AS expire
    FROM ev
),
times AS (
    SELECT app_id, otid,
           min(purchased_at) FILTER (WHERE loss) AS first_loss, max(purchased_at) FILTER (WHERE loss) AS last_loss,
           max(purchased_at) FILTER (WHERE paid) AS last_paid, min(purchased_at) FILTER (WHERE unsub) AS first_unsub,
           max(purchased_at) FILTER (WHERE billing) AS last_billing,
           max(expiration_at) FILTER (WHERE paid) AS paid_expiry,
           bool_or(unsub) AS ever_unsub, bool_or(expire) AS ever_expired
    FROM roles GROUP BY app_id, otid
),
state AS (
    SELECT *,
           coalesce(last_loss IS NOT NULL AND last_paid > last_loss, false) AS recovered,
           last_billing IS NOT NULL AND (last_paid IS NULL OR last_paid <= last_billing) AS billing_now,
           first_loss IS NULL OR coalesce(last_paid > last_loss, false)
               OR coalesce(paid_expiry > TIMESTAMPTZ '2024-07-01 12:00:00+00', false) AS alive
    FROM times
),
sales AS (
    SELECT *, row_number() OVER (PARTITION BY app_id, otid ORDER BY purchased_at, event_id) AS rn
    FROM ev WHERE name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'product_change')
),
anchors AS (
    SELECT app_id, otid,
           CAST(timezone('America/New_York', coalesce(min(install_at), min(purchased_at))) AS DATE) AS cohort_day,
           CASE WHEN lower(max(product_id) FILTER (WHERE rn = 1)) LIKE '%annual%'
                  OR lower(max(product_id) FILTER (WHERE rn = 1)) LIKE '%year%' THEN 'annual' ELSE 'weekly' END AS plan,
           min(purchased_at) FILTER (WHERE NOT is_refund AND proceeds > 0) AS first_paid_at
    FROM sales GROUP BY app_id, otid
),
churn AS (
    SELECT a.app_id, a.otid, a.plan, a.cohort_day, s.recovered, s.billing_now, s.ever_unsub, s.ever_expired,
           CAST(timezone('UTC', a.first_paid_at) AS DATE) AS first_paid_day,
           CASE WHEN a.plan = 'annual' THEN s.first_unsub WHEN s.recovered THEN NULL ELSE s.first_loss END AS churn_at
    FROM anchors a JOIN state s USING (app_id, otid)
    WHERE a.first_paid_at IS NOT NULL
),
aged AS (
    SELECT *, CAST(CAST(timezone('UTC', churn_at) AS DATE) - first_paid_day AS INTEGER) AS churn_age,
           CAST(DATE '2024-07-01' - first_paid_day AS INTEGER) AS age_today
    FROM churn
),
sliced AS (
    SELECT app_id, plan, cohort_day, churn_age, age_today, recovered, billing_now, ever_unsub, ever_expired
    FROM aged WHERE cohort_day >= DATE '2024-07-01' - 180
    UNION ALL
    SELECT app_id, 'all', cohort_day, churn_age, age_today, recovered, billing_now, ever_unsub, ever_expired
    FROM aged WHERE cohort_day >= DATE '2024-07-01' - 180
),
milestones AS (
    SELECT unnest([7, 14, 21, 28, 42, 56, 70, 84]) AS milestone
)
SELECT s.app_id, s.plan, s.cohort_day, CAST(m.milestone AS INTEGER) AS milestone, count(*) AS size,
       count(*) FILTER (WHERE s.churn_age IS NULL OR s.churn_age > m.milestone) AS retained,
       count(*) FILTER (WHERE s.age_today >= m.milestone) AS base,
       count(*) FILTER (WHERE (s.churn_age IS NULL OR s.churn_age > m.milestone) AND s.age_today >= m.milestone) AS retained_in_base,
       count(*) FILTER (WHERE s.recovered) AS recovered, count(*) FILTER (WHERE s.billing_now) AS billing_now,
       count(*) FILTER (WHERE s.ever_unsub) AS unsubscribed, count(*) FILTER (WHERE s.ever_expired) AS expired
FROM sliced s JOIN milestones m ON m.milestone > 0
GROUP BY s.app_id, s.plan, s.cohort_day, m.milestone
