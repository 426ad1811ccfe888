-- Each subscription with a sale, per geo, anchored to its install day in New York time, with plan and first payment.
WITH ev AS (
    SELECT DISTINCT * FROM revenue_events
    WHERE NOT is_sandbox AND otid IS NOT NULL AND otid <> ''
      AND name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'product_change')
),
geos AS (
    SELECT 'all' AS geo UNION ALL SELECT 'US' UNION ALL SELECT 'GB'
),
g AS (
    SELECT geos.geo, ev.* FROM ev JOIN geos ON geos.geo = 'all' OR ev.country_code = geos.geo
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY geo, app_id, otid ORDER BY purchased_at, event_id) AS rn FROM g
)
SELECT geo, app_id, otid,
       CAST(timezone('America/New_York', coalesce(min(install_at), min(purchased_at))) AS DATE) AS cohort_day,
       CASE WHEN lower(max(product_id) FILTER (WHERE rn = 1)) LIKE '%annual%'
              OR lower(max(product_id) FILTER (WHERE rn = 1)) LIKE '%year%' THEN 'annual' ELSE 'weekly' END AS plan,
       min(purchased_at) FILTER (WHERE NOT is_refund AND proceeds > 0) AS first_paid_at
FROM ranked GROUP BY geo, app_id, otid
