-- Ledger transaction type of each subscription webhook by first-match rules; unclassified webhooks are absent.
WITH typed AS (
    SELECT event_id, type,
           CASE WHEN upper(data.store) = 'STRIPE' THEN NULL
                WHEN data.price < 0 THEN 'refund'
                WHEN type = 'initial_purchase' THEN CASE WHEN data.periodType = 'TRIAL' THEN NULL ELSE 'new_subscription' END
                WHEN type = 'renewal' THEN CASE WHEN coalesce(data.isTrialConversion, false)
                                                     OR data.periodType IN ('TRIAL', 'INTRO') THEN 'trial_to_paid'
                                                ELSE 'renewal' END
                WHEN type = 'non_renewing_purchase' THEN 'one_time_purchase'
                WHEN type IN ('billing_issue', 'cancellation', 'expiration') THEN type
           END AS transaction_type
    FROM sub_webhooks
)
SELECT event_id, type, transaction_type FROM typed WHERE transaction_type IS NOT NULL
