-- Recovery flag and lifetime totals of each kept subscription webhook; a stream must end with exactly these.
SELECT event_id, transaction_type, recovered_from_billing, lifetime_spend, lifetime_payments FROM (
WITH typed AS (
    SELECT event_id, type, data,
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
),
s AS (
    SELECT event_id, lower(coalesce(data.bundleId, '') || coalesce(data.productId, '')) AS subj,
           data.productId AS pid, data.bundleId AS bid
    FROM sub_webhooks
),
rk AS (
    SELECT rule_id, priority, kind, label, lower(unnest(keywords)) AS kw
    FROM label_rules WHERE scope = 'store'
),
hits AS (
    SELECT s.event_id, rk.rule_id, rk.priority, rk.kind, rk.label, count(DISTINCT rk.kw) AS nhit
    FROM s JOIN rk ON CASE WHEN rk.kind = 'prefix' THEN starts_with(s.subj, rk.kw) ELSE contains(s.subj, rk.kw) END
    GROUP BY ALL
),
rule_kw AS (
    SELECT rule_id, count(DISTINCT kw) AS nkw FROM rk GROUP BY rule_id
),
matched AS (
    SELECT h.event_id, arg_min(h.label, h.priority) AS label
    FROM hits h JOIN rule_kw USING (rule_id)
    WHERE h.kind IN ('any', 'prefix') OR (h.kind = 'all' AND h.nhit = rule_kw.nkw)
    GROUP BY h.event_id
),
store_label AS (
    SELECT s.event_id,
           coalesce(m.label,
                    CASE WHEN len(string_split(coalesce(s.pid, ''), '.')) >= 3
                         THEN nullif(string_split(s.pid, '.')[3], '') END,
                    nullif(s.pid, ''), nullif(s.bid, ''), 'Unknown') AS app_name
    FROM s LEFT JOIN matched m USING (event_id)
),
cands AS (
    SELECT t.event_id, t.type AS event_type, t.transaction_type, l.app_name,
           coalesce(nullif(t.data.productId, ''), '') AS product_id,
           CAST(coalesce(t.data.price, 0) AS DECIMAL(18, 6)) AS price,
           CAST(coalesce(t.data.proceeds, 0) AS DECIMAL(18, 6)) AS proceeds,
           coalesce(nullif(t.data.currencyCode, ''), 'USD') AS currency,
           coalesce(nullif(t.data.store, ''), 'UNKNOWN') AS store,
           coalesce(nullif(t.data.environment, ''), 'PRODUCTION') AS environment,
           coalesce(nullif(t.data.countryCode, ''), '') AS country_code,
           w.received_at,
           CASE WHEN regexp_full_match(t.data.purchasedAt, '[0-9]+') THEN TRY_CAST(t.data.purchasedAt AS BIGINT)
                ELSE epoch_ms(TRY_CAST(t.data.purchasedAt AS TIMESTAMPTZ)) END AS purchased_at_ms,
           coalesce(nullif(t.data.originalAppUserId, ''), '') AS app_user_id,
           coalesce(nullif(t.data.originalTransactionId, ''), '') AS original_transaction_id,
           coalesce(nullif(t.data.environment, ''), 'PRODUCTION') = 'SANDBOX' AS is_sandbox
    FROM typed t JOIN store_label l USING (event_id) JOIN sub_webhooks w USING (event_id)
    WHERE t.transaction_type IS NOT NULL
),
kept AS (
    SELECT c.* FROM cands c
    WHERE c.original_transaction_id = '' OR c.purchased_at_ms IS NULL
       OR (NOT EXISTS (SELECT 1 FROM ledger g
                       WHERE coalesce(g.original_transaction_id, '') = c.original_transaction_id
                         AND g.transaction_type = c.transaction_type AND g.purchased_at_ms = c.purchased_at_ms)
           AND NOT EXISTS (SELECT 1 FROM cands e
                           WHERE e.original_transaction_id = c.original_transaction_id
                             AND e.transaction_type = c.transaction_type AND e.purchased_at_ms = c.purchased_at_ms
                             AND (e.received_at < c.received_at OR (e.received_at = c.received_at AND e.event_id < c.event_id))))
),
history AS (
    SELECT CAST(event_id AS VARCHAR) AS row_id, coalesce(original_transaction_id, '') AS otid, is_sandbox, received_at,
           transaction_type, price, store
    FROM ledger
    UNION ALL
    SELECT CAST(event_id AS VARCHAR), original_transaction_id, is_sandbox, received_at, transaction_type, price, store
    FROM kept
)
SELECT k.event_id, k.event_type, k.transaction_type, k.app_name, k.product_id, k.price, k.proceeds, k.currency, k.store,
       k.environment, k.country_code, k.received_at, k.purchased_at_ms, k.app_user_id, k.original_transaction_id,
       k.is_sandbox,
       CASE WHEN k.transaction_type <> 'renewal' OR upper(k.store) = 'STRIPE' OR k.original_transaction_id = '' THEN false
            ELSE coalesce((
                SELECT max(h.received_at) FILTER (WHERE h.transaction_type = 'billing_issue') IS NOT NULL
                       AND (max(h.received_at) FILTER (WHERE h.transaction_type IN ('renewal', 'new_subscription', 'trial_to_paid')) IS NULL
                            OR max(h.received_at) FILTER (WHERE h.transaction_type = 'billing_issue')
                               > max(h.received_at) FILTER (WHERE h.transaction_type IN ('renewal', 'new_subscription', 'trial_to_paid')))
                FROM history h
                WHERE h.otid = k.original_transaction_id AND h.is_sandbox = k.is_sandbox AND h.received_at < k.received_at), false)
       END AS recovered_from_billing,
       CASE WHEN k.transaction_type IN ('renewal', 'new_subscription', 'trial_to_paid', 'one_time_purchase') AND k.original_transaction_id <> ''
            THEN (SELECT CAST(round(sum(CASE WHEN h.transaction_type IN ('renewal', 'new_subscription', 'trial_to_paid', 'one_time_purchase') THEN h.price
                                             WHEN h.transaction_type = 'refund' THEN -abs(h.price) ELSE 0 END), 2) AS DECIMAL(18, 2))
                  FROM history h
                  WHERE h.otid = k.original_transaction_id AND h.is_sandbox = k.is_sandbox
                    AND (h.received_at < k.received_at OR (h.received_at = k.received_at AND h.row_id <= CAST(k.event_id AS VARCHAR))))
       END AS lifetime_spend,
       CASE WHEN k.transaction_type IN ('renewal', 'new_subscription', 'trial_to_paid', 'one_time_purchase') AND k.original_transaction_id <> ''
            THEN (SELECT count(*) FILTER (WHERE h.transaction_type IN ('renewal', 'new_subscription', 'trial_to_paid', 'one_time_purchase'))
                  FROM history h
                  WHERE h.otid = k.original_transaction_id AND h.is_sandbox = k.is_sandbox
                    AND (h.received_at < k.received_at OR (h.received_at = k.received_at AND h.row_id <= CAST(k.event_id AS VARCHAR))))
       END AS lifetime_payments
FROM kept k
)
