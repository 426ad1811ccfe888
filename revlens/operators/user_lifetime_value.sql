-- Lifetime value per user id from production purchase and refund app events.
WITH r AS (
    SELECT json_extract_string(props, '$.original_app_user_id') AS user_id, name, ts,
           coalesce(TRY_CAST(json_extract_string(props, '$.price') AS DOUBLE), 0) AS price
    FROM app_events
    WHERE NOT is_sandbox AND name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'refund')
)
SELECT user_id,
       sum(CASE WHEN name <> 'refund' THEN price ELSE 0 END) AS gross,
       sum(CASE WHEN name = 'refund' THEN abs(price) ELSE 0 END) AS refunded,
       sum(CASE WHEN name <> 'refund' THEN price ELSE 0 END) - sum(CASE WHEN name = 'refund' THEN abs(price) ELSE 0 END) AS total,
       count(*) FILTER (WHERE name <> 'refund' AND price > 0) AS payments,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM r WHERE user_id IS NOT NULL AND user_id <> ''
GROUP BY user_id
