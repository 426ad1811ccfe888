-- Ledger transaction type of each billing invoice with a positive amount.
SELECT id, billing_reason,
       CASE WHEN billing_reason = 'subscription_create' THEN
                CASE WHEN (lines.data[1].period IS NOT NULL AND coalesce(lines.data[1].plan.trial_period_days, 0) > 0)
                          OR coalesce(subscription_details.metadata['_sw_offer_kind'], '') = 'trial'
                     THEN 'trial_to_paid' ELSE 'new_subscription' END
            WHEN billing_reason IN ('subscription_cycle', 'subscription_update') THEN 'renewal'
            WHEN billing_reason IN ('manual', 'subscription_threshold') THEN 'one_time_purchase'
            ELSE 'renewal'
       END AS transaction_type
FROM invoices
WHERE amount_paid > 0
