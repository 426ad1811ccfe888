-- One row per subscription: the UTC day of its earliest initial purchase and its plan.
WITH ev AS (
    SELECT DISTINCT * FROM revenue_events
    WHERE NOT is_sandbox AND otid IS NOT NULL AND otid <> ''
),
firsts AS (
    SELECT app_id, otid, purchased_at, product_id,
           row_number() OVER (PARTITION BY app_id, otid ORDER BY purchased_at, event_id) AS rn
    FROM ev WHERE name = 'initial_purchase'
)
SELECT app_id, otid, CAST(timezone('UTC', purchased_at) AS DATE) AS start_day,
       CASE WHEN lower(product_id) LIKE '%annual%' OR lower(product_id) LIKE '%year%'
            THEN 'annual' ELSE 'weekly' END AS plan
FROM firsts WHERE rn = 1
