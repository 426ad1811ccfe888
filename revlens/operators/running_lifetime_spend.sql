-- Running paid total and payment count per subscription at each paid ledger row.
SELECT event_id,
       CASE WHEN transaction_type IN ('renewal', 'new_subscription', 'trial_to_paid', 'one_time_purchase')
                 AND coalesce(original_transaction_id, '') <> ''
            THEN CAST(round(sum(CASE WHEN transaction_type IN ('renewal', 'new_subscription', 'trial_to_paid', 'one_time_purchase') THEN price
                                     WHEN transaction_type = 'refund' THEN -abs(price) ELSE 0 END)
                     OVER w, 2) AS DECIMAL(18, 2)) END AS lifetime_spend,
       CASE WHEN transaction_type IN ('renewal', 'new_subscription', 'trial_to_paid', 'one_time_purchase')
                 AND coalesce(original_transaction_id, '') <> ''
            THEN sum(CASE WHEN transaction_type IN ('renewal', 'new_subscription', 'trial_to_paid', 'one_time_purchase') THEN 1 ELSE 0 END)
                 OVER w END AS lifetime_payments
FROM ledger
WINDOW w AS (PARTITION BY coalesce(original_transaction_id, ''), is_sandbox ORDER BY received_at, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
