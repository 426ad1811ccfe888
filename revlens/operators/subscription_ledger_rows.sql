-- Classified subscription webhooks projected to ledger columns with the provider defaults.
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
)
SELECT event_id, type AS event_type, transaction_type,
       coalesce(nullif(data.productId, ''), '') AS product_id,
       CAST(coalesce(data.price, 0) AS DECIMAL(18, 6)) AS price,
       CAST(coalesce(data.proceeds, 0) AS DECIMAL(18, 6)) AS proceeds,
       CAST(coalesce(data.priceInPurchasedCurrency, 0) AS DECIMAL(18, 6)) AS price_local,
       coalesce(nullif(data.currencyCode, ''), 'USD') AS currency,
       coalesce(nullif(data.store, ''), 'UNKNOWN') AS store,
       coalesce(nullif(data.environment, ''), 'PRODUCTION') AS environment,
       coalesce(nullif(data.countryCode, ''), '') AS country_code,
       CASE WHEN regexp_full_match(data.purchasedAt, '[0-9]+') THEN TRY_CAST(data.purchasedAt AS BIGINT)
            ELSE epoch_ms(TRY_CAST(data.purchasedAt AS TIMESTAMPTZ)) END AS purchased_at_ms,
       coalesce(data.isTrialConversion, false) AS is_trial_conversion,
       coalesce(nullif(data.originalAppUserId, ''), '') AS app_user_id,
       coalesce(nullif(data.originalTransactionId, ''), '') AS original_transaction_id,
       coalesce(nullif(data.environment, ''), 'PRODUCTION') = 'SANDBOX' AS is_sandbox
FROM typed WHERE transaction_type IS NOT NULL
