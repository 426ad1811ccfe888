-- Status of a daily refresh where every output succeeds: each output's row count.
SELECT 'churn_cohorts' AS output, (SELECT count(*) FROM (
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
)) AS rows, true AS ok, true AS all_ok
UNION ALL
SELECT 'refund_cohorts' AS output, (SELECT count(*) FROM (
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
)) AS rows, true AS ok, true AS all_ok
UNION ALL
SELECT 'retention_cohorts' AS output, (SELECT count(*) FROM (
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
)) AS rows, true AS ok, true AS all_ok
UNION ALL
SELECT 'spend_sync' AS output, (SELECT count(*) FROM (
SELECT * FROM (
WITH lines AS (
    SELECT report_id, account, fetched_at, unnest(rows) AS r FROM spend_reports
),
keys AS (
    SELECT lower(trim(unnest(keywords))) AS k, app_id, priority FROM label_rules WHERE scope = 'spend'
),
best AS (
    SELECT k, arg_min(app_id, priority) AS app_id FROM keys GROUP BY k
),
parsed AS (
    SELECT l.account, l.fetched_at, b.app_id,
           CASE WHEN lower(trim(l.r.country)) IN ('united states', 'us') THEN 'US'
                WHEN lower(trim(l.r.country)) IN ('united kingdom', 'uk', 'gb') THEN 'GB' END AS iso,
           substr(coalesce(nullif(l.r.day, ''), nullif(l.r.date, '')), 1, 10) AS date_text,
           coalesce(TRY_CAST(trim(l.r.network_cost) AS DECIMAL(18, 6)), 0) AS cost
    FROM lines l LEFT JOIN best b ON b.k = lower(trim(l.r.app))
),
ok AS (
    SELECT account, fetched_at, app_id, iso, cost,
           CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_text AS DATE) END AS date
    FROM parsed
),
usable AS (
    SELECT * FROM ok WHERE app_id IS NOT NULL AND date IS NOT NULL
),
current_lines AS (
    SELECT u.* FROM usable u
    WHERE u.fetched_at = (SELECT max(v.fetched_at) FROM usable v WHERE v.account = u.account AND v.date = u.date)
),
geo_lines AS (
    SELECT app_id, 'all' AS geo, date, cost FROM current_lines
    UNION ALL
    SELECT app_id, iso, date, cost FROM current_lines WHERE iso IS NOT NULL
)
SELECT g.app_id, g.geo, g.date, a.app_name, CAST(round(sum(g.cost), 2) AS DECIMAL(18, 2)) AS spend_usd
FROM geo_lines g LEFT JOIN apps a ON a.app_id = g.app_id
GROUP BY g.app_id, g.geo, g.date, a.app_name
) WHERE date BETWEEN DATE '2024-06-18' AND DATE '2024-07-01'
)) AS rows, true AS ok, true AS all_ok
UNION ALL
SELECT 'roas_cohorts' AS output, (SELECT count(*) FROM (
WITH ev AS (
    SELECT DISTINCT * FROM revenue_events
    WHERE NOT is_sandbox AND otid IS NOT NULL AND otid <> ''
),
sales AS (
    SELECT * FROM ev WHERE name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'product_change')
),
geos AS (
    SELECT 'all' AS geo UNION ALL SELECT 'US' UNION ALL SELECT 'GB'
),
anchors AS (
    SELECT geos.geo, s.app_id, s.otid,
           CAST(timezone('America/New_York', coalesce(min(s.install_at), min(s.purchased_at))) AS DATE) AS cohort_day
    FROM sales s JOIN geos ON geos.geo = 'all' OR s.country_code = geos.geo
    GROUP BY geos.geo, s.app_id, s.otid
),
revenue AS (
    SELECT a.geo, a.app_id, a.cohort_day,
           CAST(timezone('America/New_York', e.ts) AS DATE) - a.cohort_day AS age,
           CASE WHEN e.is_refund THEN -abs(e.proceeds) ELSE e.proceeds END AS net, e.is_refund
    FROM anchors a JOIN ev e ON e.app_id = a.app_id AND e.otid = a.otid
    WHERE e.name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'product_change') OR e.is_refund
),
buyers AS (
    SELECT app_id, geo, cohort_day, count(DISTINCT otid) AS buyers
    FROM anchors WHERE cohort_day >= DATE '2024-07-01' - 180 GROUP BY ALL
),
money AS (
    SELECT app_id, geo, cohort_day,
           coalesce(sum(net) FILTER (WHERE age <= 0), 0) AS p0, coalesce(sum(net) FILTER (WHERE age <= 7), 0) AS p7,
           coalesce(sum(net) FILTER (WHERE age <= 14), 0) AS p14, coalesce(sum(net) FILTER (WHERE age <= 30), 0) AS p30,
           coalesce(sum(net) FILTER (WHERE age <= 45), 0) AS p45, coalesce(sum(net) FILTER (WHERE age <= 60), 0) AS p60,
           coalesce(sum(net) FILTER (WHERE age <= 90), 0) AS p90, coalesce(sum(net), 0) AS lifetime,
           coalesce(sum(abs(net)) FILTER (WHERE is_refund), 0) AS refunds
    FROM revenue GROUP BY ALL
),
spend_lines AS (
    SELECT report_id, account, fetched_at, unnest(rows) AS r FROM spend_reports
),
keys AS (
    SELECT lower(trim(unnest(keywords))) AS k, app_id, priority FROM label_rules WHERE scope = 'spend'
),
best AS (
    SELECT k, arg_min(app_id, priority) AS app_id FROM keys GROUP BY k
),
parsed AS (
    SELECT l.account, l.fetched_at, b.app_id,
           CASE WHEN lower(trim(l.r.country)) IN ('united states', 'us') THEN 'US'
                WHEN lower(trim(l.r.country)) IN ('united kingdom', 'uk', 'gb') THEN 'GB' END AS iso,
           substr(coalesce(nullif(l.r.day, ''), nullif(l.r.date, '')), 1, 10) AS date_text,
           coalesce(TRY_CAST(trim(l.r.network_cost) AS DECIMAL(18, 6)), 0) AS cost
    FROM spend_lines l LEFT JOIN best b ON b.k = lower(trim(l.r.app))
),
usable AS (
    SELECT * FROM (
        SELECT account, fetched_at, app_id, iso, cost,
               CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_text AS DATE) END AS date
        FROM parsed
    ) WHERE app_id IS NOT NULL AND date IS NOT NULL
),
current_lines AS (
    SELECT u.* FROM usable u
    WHERE u.fetched_at = (SELECT max(v.fetched_at) FROM usable v WHERE v.account = u.account AND v.date = u.date)
),
spend AS (
    SELECT app_id, geo, date, round(sum(cost), 2) AS spend_usd FROM (
        SELECT app_id, 'all' AS geo, date, cost FROM current_lines
        UNION ALL
        SELECT app_id, iso, date, cost FROM current_lines WHERE iso IS NOT NULL
    ) GROUP BY ALL
)
SELECT b.app_id, b.geo, b.cohort_day, CAST(DATE '2024-07-01' - b.cohort_day AS INTEGER) AS age_days, b.buyers,
       CAST(round(m.p0, 2) AS DECIMAL(18, 2)) AS p0, CAST(round(m.p7, 2) AS DECIMAL(18, 2)) AS p7,
       CAST(round(m.p14, 2) AS DECIMAL(18, 2)) AS p14, CAST(round(m.p30, 2) AS DECIMAL(18, 2)) AS p30,
       CAST(round(m.p45, 2) AS DECIMAL(18, 2)) AS p45, CAST(round(m.p60, 2) AS DECIMAL(18, 2)) AS p60,
       CAST(round(m.p90, 2) AS DECIMAL(18, 2)) AS p90, CAST(round(m.lifetime, 2) AS DECIMAL(18, 2)) AS lifetime,
       CAST(round(m.refunds, 2) AS DECIMAL(18, 2)) AS refunds,
       CAST(CASE WHEN s.spend_usd > 0 THEN s.spend_usd END AS DECIMAL(18, 2)) AS spend
FROM buyers b
LEFT JOIN money m USING (app_id, geo, cohort_day)
LEFT JOIN spend s ON s.app_id = b.app_id AND s.geo = b.geo AND s.date = b.cohort_day
)) AS rows, true AS ok, true AS all_ok
UNION ALL
SELECT 'proas_inputs' AS output, (SELECT count(*) FROM (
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
    SELECT * FROM ev WHERE name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'product_change')
),
geos AS (
    SELECT 'all' AS geo UNION ALL SELECT 'US' UNION ALL SELECT 'GB'
),
geo_sales AS (
    SELECT geos.geo, s.*, row_number() OVER (PARTITION BY geos.geo, s.app_id, s.otid ORDER BY s.purchased_at, s.event_id) AS rn
    FROM sales s JOIN geos ON geos.geo = 'all' OR s.country_code = geos.geo
),
anchors AS (
    SELECT geo, app_id, otid,
           CAST(timezone('America/New_York', coalesce(min(install_at), min(purchased_at))) AS DATE) AS cohort_day,
           CASE WHEN lower(max(product_id) FILTER (WHERE rn = 1)) LIKE '%annual%'
                  OR lower(max(product_id) FILTER (WHERE rn = 1)) LIKE '%year%' THEN 'annual' ELSE 'weekly' END AS plan,
           min(purchased_at) FILTER (WHERE NOT is_refund AND proceeds > 0) AS first_paid_at
    FROM geo_sales GROUP BY geo, app_id, otid
),
weekly_first AS (
    SELECT app_id, otid, proceeds,
           row_number() OVER (PARTITION BY app_id, otid ORDER BY purchased_at, event_id) AS rn
    FROM sales WHERE NOT is_refund AND proceeds > 0 AND lower(product_id) LIKE '%week%'
),
economics AS (
    SELECT e.app_id, e.otid,
           coalesce(sum(e.proceeds) FILTER (WHERE e.name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'product_change')
                                            AND NOT e.is_refund), 0)
             - coalesce(sum(abs(e.proceeds)) FILTER (WHERE e.is_refund), 0) AS net,
           max(w.proceeds) AS weekly_price
    FROM ev e LEFT JOIN weekly_first w ON w.app_id = e.app_id AND w.otid = e.otid AND w.rn = 1
    GROUP BY e.app_id, e.otid
),
subs AS (
    SELECT a.geo, a.app_id, a.cohort_day, a.plan, s.alive, s.ever_unsub, x.net, x.weekly_price
    FROM anchors a JOIN state s USING (app_id, otid) JOIN economics x USING (app_id, otid)
    WHERE a.first_paid_at IS NOT NULL AND a.cohort_day >= DATE '2024-07-01' - 180
),
grouped AS (
    SELECT app_id, geo, cohort_day,
           count(*) FILTER (WHERE plan = 'weekly') AS weekly_subs,
           count(*) FILTER (WHERE plan = 'weekly' AND alive) AS weekly_alive,
           count(*) FILTER (WHERE plan = 'annual') AS annual_subs,
           count(*) FILTER (WHERE plan = 'annual' AND NOT ever_unsub) AS annual_on,
           coalesce(sum(net) FILTER (WHERE plan = 'weekly'), 0) AS net_weekly,
           coalesce(sum(net) FILTER (WHERE plan = 'annual'), 0) AS net_annual,
           coalesce(sum(net), 0) AS net_total,
           count(*) FILTER (WHERE plan = 'weekly' AND alive AND weekly_price IS NOT NULL) AS price_n,
           sum(weekly_price) FILTER (WHERE plan = 'weekly' AND alive AND weekly_price IS NOT NULL) AS price_sum,
           min(weekly_price) FILTER (WHERE plan = 'weekly') AS price_min,
           max(weekly_price) FILTER (WHERE plan = 'weekly') AS price_max
    FROM subs GROUP BY app_id, geo, cohort_day
),
spend_lines AS (
    SELECT report_id, account, fetched_at, unnest(rows) AS r FROM spend_reports
),
keys AS (
    SELECT lower(trim(unnest(keywords))) AS k, app_id, priority FROM label_rules WHERE scope = 'spend'
),
best AS (
    SELECT k, arg_min(app_id, priority) AS app_id FROM keys GROUP BY k
),
parsed AS (
    SELECT l.account, l.fetched_at, b.app_id,
           CASE WHEN lower(trim(l.r.country)) IN ('united states', 'us') THEN 'US'
                WHEN lower(trim(l.r.country)) IN ('united kingdom', 'uk', 'gb') THEN 'GB' END AS iso,
           substr(coalesce(nullif(l.r.day, ''), nullif(l.r.date, '')), 1, 10) AS date_text,
           coalesce(TRY_CAST(trim(l.r.network_cost) AS DECIMAL(18, 6)), 0) AS cost
    FROM spend_lines l LEFT JOIN best b ON b.k = lower(trim(l.r.app))
),
usable AS (
    SELECT * FROM (
        SELECT account, fetched_at, app_id, iso, cost,
               CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_text AS DATE) END AS date
        FROM parsed
    ) WHERE app_id IS NOT NULL AND date IS NOT NULL
),
current_lines AS (
    SELECT u.* FROM usable u
    WHERE u.fetched_at = (SELECT max(v.fetched_at) FROM usable v WHERE v.account = u.account AND v.date = u.date)
),
spend AS (
    SELECT app_id, geo, date, round(sum(cost), 2) AS spend_usd FROM (
        SELECT app_id, 'all' AS geo, date, cost FROM current_lines
        UNION ALL
        SELECT app_id, iso, date, cost FROM current_lines WHERE iso IS NOT NULL
    ) GROUP BY ALL
)
SELECT g.app_id, g.geo, g.cohort_day, g.weekly_subs, g.weekly_alive, g.annual_subs, g.annual_on,
       CAST(g.net_weekly AS DECIMAL(18, 6)) AS net_weekly, CAST(g.net_annual AS DECIMAL(18, 6)) AS net_annual,
       CAST(g.net_total AS DECIMAL(18, 6)) AS net_total, g.price_n,
       -- Half-up rounding to thousandths in exact integer arithmetic on micro-units.
       CAST(CASE WHEN g.price_n > 0
                 THEN ((2 * CAST(g.price_sum * 1000000 AS HUGEINT) + g.price_n * 1000) // (2 * g.price_n * 1000)) / 1000.0
                 ELSE 0 END AS DECIMAL(18, 3)) AS price_mean,
       CAST(coalesce(g.price_min, 0) AS DECIMAL(18, 6)) AS price_min,
       CAST(coalesce(g.price_max, 0) AS DECIMAL(18, 6)) AS price_max,
       CAST(CASE WHEN s.spend_usd > 0 THEN s.spend_usd END AS DECIMAL(18, 2)) AS spend
FROM grouped g
LEFT JOIN spend s ON s.app_id = g.app_id AND s.geo = g.geo AND s.date = g.cohort_day
)) AS rows, true AS ok, true AS all_ok
UNION ALL
SELECT 'weekly_proceeds_estimate' AS output, (SELECT count(*) FROM (
WITH ev AS (
    SELECT DISTINCT * FROM revenue_events WHERE NOT is_sandbox
),
apps_seen AS (
    SELECT DISTINCT app_id FROM ev
),
geos AS (
    SELECT 'all' AS geo UNION ALL SELECT 'US' UNION ALL SELECT 'GB'
),
weekly AS (
    SELECT * FROM ev
    WHERE purchased_at >= TIMESTAMPTZ '2024-04-02 12:00:00+00' AND lower(product_id) LIKE '%week%'
),
stats AS (
    SELECT a.app_id, g.geo,
           count(w.event_id) FILTER (WHERE w.name = 'renewal' AND NOT w.is_refund AND w.proceeds > 0) AS n,
           coalesce(sum(w.proceeds) FILTER (WHERE w.name = 'renewal' AND NOT w.is_refund AND w.proceeds > 0), 0)
             - coalesce(sum(abs(w.proceeds)) FILTER (WHERE w.is_refund), 0) AS net
    FROM apps_seen a CROSS JOIN geos g
    LEFT JOIN weekly w ON w.app_id = a.app_id AND (g.geo = 'all' OR w.country_code = g.geo)
    GROUP BY a.app_id, g.geo
),
means AS (
    -- Half-up rounding to thousandths in exact integer arithmetic on micro-units.
    SELECT app_id, geo, n,
           CASE WHEN n > 0 THEN (2 * CAST(net * 1000000 AS HUGEINT) + n * 1000) // (2 * n * 1000) END AS thousandths
    FROM stats
),
valid AS (
    SELECT *, n >= 30 AND thousandths > 0 AS ok FROM means
)
SELECT v.app_id, v.geo,
       CAST(CASE WHEN v.ok THEN v.thousandths WHEN a.ok THEN a.thousandths END / 1000.0 AS DECIMAL(18, 3)) AS value,
       CASE WHEN v.ok THEN v.n WHEN a.ok THEN a.n ELSE 0 END AS n,
       CASE WHEN v.ok THEN CASE WHEN v.geo = 'all' THEN 'app' ELSE 'app_geo' END
            WHEN a.ok THEN 'app_fallback' END AS source
FROM valid v JOIN valid a ON a.app_id = v.app_id AND a.geo = 'all'
)) AS rows, true AS ok, true AS all_ok
