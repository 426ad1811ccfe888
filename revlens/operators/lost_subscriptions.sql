-- Subscriptions with a cancel or billing-issue signal, lost unless a paid renewal follows the first one.
WITH ev AS (
    SELECT DISTINCT * FROM revenue_events
    WHERE NOT is_sandbox AND otid IS NOT NULL AND otid <> ''
),
leave AS (
    SELECT app_id, otid, min(ts) AS leave_at
    FROM ev WHERE name IN ('cancellation', 'billing_issue') GROUP BY app_id, otid
)
SELECT l.app_id, l.otid, l.leave_at,
       NOT EXISTS (
           SELECT 1 FROM ev r
           WHERE r.app_id = l.app_id AND r.otid = l.otid AND r.name = 'renewal'
             AND NOT r.is_refund AND r.price > 0
             AND epoch(date_trunc('second', r.ts)) > epoch(date_trunc('second', l.leave_at))
       ) AS lost
FROM leave l
