-- Per-subscription state on the purchase clock: losses, payments, unsubscribes, billing trouble and whether it is alive.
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
)
SELECT app_id, otid, first_loss, last_loss, last_paid, first_unsub, last_billing, paid_expiry, ever_unsub, ever_expired,
       recovered, billing_now, alive
FROM state
