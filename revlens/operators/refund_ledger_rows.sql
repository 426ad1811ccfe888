-- Refunded billing charges as negative ledger rows, attributed through the charge's invoice.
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
