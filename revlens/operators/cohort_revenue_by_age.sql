-- Every sale and refund of an anchored subscription with its age in New York days and its signed net proceeds.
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
)
SELECT a.geo, a.app_id, a.otid, e.event_id, a.cohort_day,
       CAST(CAST(timezone('America/New_York', e.ts) AS DATE) - a.cohort_day AS INTEGER) AS age,
       CASE WHEN e.is_refund THEN -abs(e.proceeds) ELSE e.proceeds END AS net, e.is_refund
FROM anchors a
JOIN ev e ON e.app_id = a.app_id AND e.otid = a.otid
WHERE e.name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'product_change') OR e.is_refund
