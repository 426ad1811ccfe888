-- Production revenue log rows with a usable subscription id; repeated rows are kept as they are.
SELECT event_id, app_id, otid, user_id, name, ts, purchased_at, product_id, price, proceeds
FROM revenue_events
WHERE NOT is_sandbox AND otid IS NOT NULL AND otid <> ''
