-- Subscription key, user id and sandbox flag of every billing invoice and charge.
WITH inv AS (
    SELECT 'invoice' AS kind, id, subscription, customer, livemode,
           CASE WHEN subscription_details.metadata IS NOT NULL
                THEN subscription_details.metadata ELSE metadata END AS meta
    FROM invoices
),
ch AS (
    SELECT 'charge' AS kind, id, NULL AS subscription, customer, livemode, metadata AS meta FROM charges
),
objs AS (
    SELECT * FROM inv UNION ALL SELECT * FROM ch
)
SELECT kind, id,
       coalesce(nullif(subscription, ''), nullif(customer, ''), nullif(id, ''), '') AS original_transaction_id,
       coalesce(nullif(meta['gw_uid'], ''), nullif(meta['_sw_app_user_id'], ''), nullif(meta['handle'], ''),
                nullif(customer, ''), '') AS app_user_id,
       coalesce(livemode = false, false) AS is_sandbox,
       CASE WHEN coalesce(livemode = false, false) THEN 'SANDBOX' ELSE 'PRODUCTION' END AS environment
FROM objs
