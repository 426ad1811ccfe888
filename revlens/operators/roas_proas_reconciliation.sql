-- ROAS lifetime net against projection-input net per install cohort, explained by subscriptions that never paid.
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
),
roas AS (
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
),
proas AS (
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
)
SELECT r.app_id, r.geo, r.cohort_day, r.lifetime AS roas_lifetime,
       CAST(coalesce(round(p.net_total, 2), 0) AS DECIMAL(18, 2)) AS proas_net,
       r.buyers - coalesce(p.weekly_subs + p.annual_subs, 0) AS unpaid_subs,
       CAST(r.lifetime - coalesce(round(p.net_total, 2), 0) AS DECIMAL(18, 2)) AS diff,
       r.lifetime - coalesce(round(p.net_total, 2), 0) = 0 AS agree
FROM roas r LEFT JOIN proas p USING (app_id, geo, cohort_day)
