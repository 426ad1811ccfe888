-- The 60 newest production sales, renewals and refunds.
SELECT CAST(row_number() OVER (ORDER BY received_at DESC, event_id DESC) AS INTEGER) AS rank,
       event_id, received_at, transaction_type, app_name, price
FROM ledger
WHERE is_sandbox = false
  AND transaction_type IN ('new_subscription', 'trial_to_paid', 'one_time_purchase', 'renewal', 'refund')
ORDER BY received_at DESC, event_id DESC
LIMIT 60
