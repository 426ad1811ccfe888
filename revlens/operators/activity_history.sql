-- The second page of the activity feed: the 60 feed rows right after the first page's last row.
WITH feed AS (
    SELECT event_id, received_at, transaction_type, app_name, price,
           row_number() OVER (ORDER BY received_at DESC, event_id DESC) AS pos
    FROM ledger
    WHERE is_sandbox = false
      AND transaction_type IN ('new_subscription', 'trial_to_paid', 'one_time_purchase', 'renewal', 'refund')
),
cursor_row AS (
    SELECT received_at, event_id FROM feed WHERE pos = (SELECT least(60, max(pos)) FROM feed)
)
SELECT CAST(row_number() OVER (ORDER BY f.received_at DESC, f.event_id DESC) AS INTEGER) AS rank,
       f.event_id, f.received_at, f.transaction_type, f.app_name, f.price
FROM feed f
JOIN cursor_row c ON f.received_at < c.received_at OR (f.received_at = c.received_at AND f.event_id < c.event_id)
ORDER BY f.received_at DESC, f.event_id DESC
LIMIT 60
