-- Billing history since 2024-01-03 12:00 UTC not yet in the ledger: paid invoices, refunds and standalone charges.
WITH candidates AS (
    SELECT id AS stripe_dedupe_key, transaction_type, 'invoice.paid' AS event_type, app_name, product_id, price,
           purchased_at_ms, original_transaction_id, app_user_id, is_sandbox
    FROM (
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
    ) WHERE purchased_at_ms >= 1704283200000
    UNION ALL
    SELECT id, 'refund', 'charge.refunded', app_name, product_id, price, purchased_at_ms, original_transaction_id,
           app_user_id, is_sandbox
    FROM (
WITH inv AS (
    SELECT i.id AS inv_id, i.subscription AS inv_subscription,
           coalesce(nullif(i.lines.data[1].price.id, ''), nullif(i.lines.data[1].plan.id, ''), '') AS inv_price_id,
           coalesce(i.lines.data[1].price.product, i.lines.data[1].plan.product) AS inv_product,
           i.subscription_details.metadata AS inv_sub_meta
    FROM invoices i
),
refunded AS (
    SELECT c.*, inv.*, p.name AS product_name
    FROM charges c
    LEFT JOIN inv ON inv.inv_id = c.invoice
    LEFT JOIN products p ON p.id = inv.inv_product
    WHERE coalesce(c.refunded, false) OR coalesce(c.amount_refunded > 0, false)
),
shaped AS (
    SELECT *,
           CASE WHEN inv_id IS NOT NULL AND inv_sub_meta IS NOT NULL THEN inv_sub_meta ELSE metadata END AS meta,
           coalesce(nullif(CASE WHEN inv_id IS NOT NULL THEN product_name END, ''), nullif(description, '')) AS ref_name,
           CASE WHEN inv_id IS NOT NULL THEN coalesce(inv_price_id, '') ELSE '' END AS ref_price_id,
           CASE WHEN inv_id IS NOT NULL THEN coalesce(inv_subscription, '') ELSE '' END AS ref_subscription
    FROM refunded
),
objs AS (
    SELECT 'charge' AS kind, id, meta, ref_name AS name FROM shaped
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
SELECT s.id,
       CAST(-abs(CASE WHEN coalesce(s.amount_refunded, 0) <> 0 THEN s.amount_refunded ELSE s.amount END) / 100
            AS DECIMAL(18, 6)) AS price,
       coalesce(nullif(s.ref_price_id, ''), nullif(s.ref_name, ''), '') AS product_id,
       l.app_name,
       s.created * 1000 AS purchased_at_ms,
       coalesce(nullif(s.meta['gw_uid'], ''), nullif(s.meta['_sw_app_user_id'], ''), nullif(s.meta['handle'], ''),
                nullif(s.customer, ''), '') AS app_user_id,
       coalesce(nullif(s.ref_subscription, ''), nullif(s.customer, ''), nullif(s.id, ''), '') AS original_transaction_id,
       coalesce(s.livemode = false, false) AS is_sandbox,
       s.id AS stripe_dedupe_key
FROM shaped s JOIN labeled l ON l.id = s.id
    ) WHERE purchased_at_ms >= 1704283200000
    UNION ALL
    SELECT id, transaction_type, 'charge.succeeded', app_name, product_id, price, purchased_at_ms, original_transaction_id,
           app_user_id, is_sandbox
    FROM (
WITH standalone AS (
    SELECT *, coalesce(metadata['plan'], '') AS plan FROM charges
    WHERE status = 'succeeded' AND amount > 0 AND (invoice IS NULL OR invoice = '')
),
objs AS (
    SELECT 'charge' AS kind, id, metadata AS meta, description AS name FROM standalone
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
SELECT c.id,
       CASE WHEN c.plan <> '' THEN 'new_subscription' ELSE 'one_time_purchase' END AS transaction_type,
       CAST(c.amount / 100 AS DECIMAL(18, 6)) AS price,
       coalesce(nullif(upper(c.currency), ''), 'USD') AS currency,
       CASE WHEN c.plan <> '' THEN 'stripe_charge:' || c.plan ELSE coalesce(nullif(c.description, ''), '') END AS product_id,
       l.app_name,
       coalesce(nullif(upper(c.billing_details.address.country), ''), '') AS country_code,
       c.created * 1000 AS purchased_at_ms,
       coalesce(nullif(c.metadata['gw_uid'], ''), nullif(c.metadata['_sw_app_user_id'], ''), nullif(c.metadata['handle'], ''),
                nullif(c.customer, ''), '') AS app_user_id,
       coalesce(nullif(c.customer, ''), nullif(c.id, ''), '') AS original_transaction_id,
       coalesce(c.livemode = false, false) AS is_sandbox,
       c.id AS stripe_dedupe_key
FROM standalone c JOIN labeled l ON l.id = c.id
    ) WHERE purchased_at_ms >= 1704283200000
),
marked AS (
    SELECT c.*, EXISTS (SELECT 1 FROM ledger g WHERE g.stripe_dedupe_key = c.stripe_dedupe_key
                                                 AND g.transaction_type = c.transaction_type) AS stored
    FROM candidates c
)
SELECT stripe_dedupe_key, transaction_type, event_type, app_name, product_id, price,
       make_timestamptz(purchased_at_ms * 1000) AS received_at, original_transaction_id, app_user_id, is_sandbox,
       true AS backfilled
FROM marked WHERE NOT stored
