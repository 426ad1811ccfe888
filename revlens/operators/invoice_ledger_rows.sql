-- Paid billing invoices with a positive amount as ledger rows.
WITH inv AS (
    SELECT i.*, coalesce(nullif(i.lines.data[1].price.id, ''), nullif(i.lines.data[1].plan.id, ''), '') AS price_id,
           coalesce(i.lines.data[1].price.product, i.lines.data[1].plan.product) AS product
    FROM invoices i
),
inv_named AS (
    SELECT inv.*, coalesce(nullif(p.name, ''), '') AS product_name,
           CASE WHEN inv.subscription_details.metadata IS NOT NULL THEN inv.subscription_details.metadata
                ELSE inv.metadata END AS meta
    FROM inv LEFT JOIN products p ON p.id = inv.product
),
paid AS (
    SELECT * FROM inv_named WHERE status = 'paid' AND amount_paid > 0
),
objs AS (
    SELECT 'invoice' AS kind, id, meta, product_name AS name FROM paid
),
rules AS (
    SELECT rule_id, priority, kind AS rkind, label, keywords FROM label_rules WHERE scope = 'billing'
),
exact_kw AS (
    SELECT priority, label, unnest(keywords) AS kw FROM rules WHERE rkind = 'exact'
),
name_kw AS (
    SELECT rule_id, priority, rkind, label, lower(unnest(keywords)) AS kw FROM rules WHERE rkind <> 'exact'
),
rule_kw AS (
    SELECT rule_id, count(DISTINCT kw) AS nkw FROM name_kw GROUP BY rule_id
),
ref AS (
    SELECT o.*, coalesce(nullif(meta['_sw_initiating_application_id'], ''), nullif(meta['_sw_application_id'], ''), '') AS app_ref
    FROM objs o
),
by_ref AS (
    SELECT r.kind, r.id, arg_min(e.label, e.priority) AS label
    FROM ref r JOIN exact_kw e ON e.kw = r.app_ref GROUP BY r.kind, r.id
),
name_hits AS (
    SELECT r.kind, r.id, n.rule_id, n.priority, n.rkind, n.label, count(DISTINCT n.kw) AS nhit
    FROM ref r JOIN name_kw n
      ON CASE WHEN n.rkind = 'prefix' THEN starts_with(lower(coalesce(r.name, '')), n.kw)
              ELSE contains(lower(coalesce(r.name, '')), n.kw) END
    GROUP BY ALL
),
by_name AS (
    SELECT h.kind, h.id, arg_min(h.label, h.priority) AS label
    FROM name_hits h JOIN rule_kw USING (rule_id)
    WHERE h.rkind IN ('any', 'prefix') OR (h.rkind = 'all' AND h.nhit = rule_kw.nkw)
    GROUP BY h.kind, h.id
),
labeled AS (
    SELECT r.*, coalesce(b1.label, b2.label, nullif(r.name, ''), 'Stripe') AS app_name
    FROM ref r LEFT JOIN by_ref b1 USING (kind, id) LEFT JOIN by_name b2 USING (kind, id)
)
SELECT p.id,
       CASE WHEN p.billing_reason = 'subscription_create' THEN
                CASE WHEN (p.lines.data[1].period IS NOT NULL AND coalesce(p.lines.data[1].plan.trial_period_days, 0) > 0)
                          OR coalesce(p.subscription_details.metadata['_sw_offer_kind'], '') = 'trial'
                     THEN 'trial_to_paid' ELSE 'new_subscription' END
            WHEN p.billing_reason IN ('manual', 'subscription_threshold') THEN 'one_time_purchase'
            ELSE 'renewal' END AS transaction_type,
       CAST(p.amount_paid / 100 AS DECIMAL(18, 6)) AS price,
       coalesce(nullif(upper(p.currency), ''), 'USD') AS currency,
       coalesce(nullif(p.price_id, ''), nullif(p.product_name, ''), '') AS product_id,
       l.app_name,
       coalesce(nullif(upper(p.account_country), ''), '') AS country_code,
       p.created * 1000 AS purchased_at_ms,
       coalesce(nullif(p.meta['gw_uid'], ''), nullif(p.meta['_sw_app_user_id'], ''), nullif(p.meta['handle'], ''),
                nullif(p.customer, ''), '') AS app_user_id,
       coalesce(nullif(p.subscription, ''), nullif(p.customer, ''), nullif(p.id, ''), '') AS original_transaction_id,
       coalesce(p.livemode = false, false) AS is_sandbox,
       p.id AS stripe_dedupe_key
FROM paid p JOIN labeled l ON l.id = p.id
