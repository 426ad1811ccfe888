-- Lifecycle role flags of each production revenue event of a subscription.
SELECT DISTINCT event_id,
       coalesce(name IN ('expiration', 'cancellation', 'billing_issue') OR cancel_reason = 'BILLING_ERROR', false) AS loss,
       coalesce(name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'product_change')
                AND is_refund = false AND proceeds > 0, false) AS paid,
       coalesce(cancel_reason = 'UNSUBSCRIBE', false) AS unsub,
       coalesce(name = 'billing_issue' OR cancel_reason = 'BILLING_ERROR', false) AS billing,
       coalesce(name = 'cancellation' OR cancel_reason = 'UNSUBSCRIBE', false) AS cancel,
       coalesce(name = 'expiration', false) AS expire
FROM revenue_events
WHERE NOT is_sandbox AND otid IS NOT NULL AND otid <> ''
