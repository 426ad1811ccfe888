-- Action counts of the legacy billing-row repair.
WITH prices AS (
    SELECT unnest(keywords) AS k, label, priority FROM label_rules WHERE scope = 'price'
),
mapped AS (
    SELECT k, arg_min(label, priority) AS label FROM prices GROUP BY k
),
rows_ AS (
    SELECT l.*, regexp_extract(coalesce(l.product_id, ''), 'price_[A-Za-z0-9]+', 0) AS price_id
    FROM ledger l WHERE l.store = 'STRIPE'
),
acted AS (
    SELECT CASE WHEN coalesce(r.backfilled, false) THEN 'deleted'
                WHEN coalesce(regexp_matches(r.app_name, '^(live:|test:)?price_') OR r.app_name = 'Stripe Web', false)
                     AND m.label IS NOT NULL THEN 'relabeled'
                WHEN coalesce(regexp_matches(r.app_name, '^(live:|test:)?price_') OR r.app_name = 'Stripe Web', false) THEN 'skipped'
                ELSE 'already_clean' END AS action
    FROM rows_ r LEFT JOIN mapped m ON m.k = r.price_id
)
SELECT count(*) AS stripe_rows,
       count(*) FILTER (WHERE action = 'relabeled') AS relabeled,
       count(*) FILTER (WHERE action = 'deleted') AS deleted,
       count(*) FILTER (WHERE action = 'skipped') AS skipped,
       count(*) FILTER (WHERE action = 'already_clean') AS already_clean
FROM acted
