-- The repaired ledger: backfilled billing rows removed, raw price-id labels replaced by their app.
WITH prices AS (
    SELECT unnest(keywords) AS k, label, priority FROM label_rules WHERE scope = 'price'
),
mapped AS (
    SELECT k, arg_min(label, priority) AS label FROM prices GROUP BY k
),
rows_ AS (
    SELECT l.*, regexp_extract(coalesce(l.product_id, ''), 'price_[A-Za-z0-9]+', 0) AS price_id,
           coalesce(regexp_matches(l.app_name, '^(live:|test:)?price_') OR l.app_name = 'Stripe Web', false) AS legacy
    FROM ledger l
)
SELECT r.event_id,
       CASE WHEN r.store = 'STRIPE' AND r.legacy AND m.label IS NOT NULL THEN m.label ELSE r.app_name END AS app_name,
       CASE WHEN r.store = 'STRIPE' AND r.legacy AND m.label IS NOT NULL THEN true ELSE r.relabeled_from_legacy END
           AS relabeled_from_legacy,
       r.store, r.product_id
FROM rows_ r LEFT JOIN mapped m ON m.k = r.price_id
WHERE NOT (r.store = 'STRIPE' AND coalesce(r.backfilled, false))
