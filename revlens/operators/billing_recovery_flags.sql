-- Renewals that follow an unresolved billing issue in their subscription's earlier history.
SELECT r.event_id,
       CASE WHEN upper(coalesce(r.store, '')) = 'STRIPE' OR coalesce(r.original_transaction_id, '') = '' THEN false
            ELSE coalesce((
                SELECT max(CASE WHEN h.transaction_type = 'billing_issue' THEN h.received_at END) IS NOT NULL
                       AND (max(CASE WHEN h.transaction_type IN ('renewal', 'new_subscription', 'trial_to_paid') THEN h.received_at END) IS NULL
                            OR max(CASE WHEN h.transaction_type = 'billing_issue' THEN h.received_at END)
                               > max(CASE WHEN h.transaction_type IN ('renewal', 'new_subscription', 'trial_to_paid') THEN h.received_at END))
                FROM ledger h
                WHERE h.original_transaction_id = r.original_transaction_id AND h.is_sandbox = r.is_sandbox
                  AND h.received_at < r.received_at), false)
       END AS recovered_from_billing
FROM ledger r WHERE r.transaction_type = 'renewal'
