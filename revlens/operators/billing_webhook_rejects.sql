-- Billing envelope deliveries that give no new ledger row, with the first reason that applies.
WITH env AS (
    -- Identical copies of one delivery count once.
    SELECT DISTINCT ON (id, received_at) id AS envelope_id, received_at, livemode AS env_livemode, created AS env_created,
           CASE WHEN type IN ('invoice.paid', 'invoice.payment_succeeded') THEN 'invoice'
                WHEN type = 'charge.succeeded' THEN 'charge' ELSE 'refund' END AS route,
           data.object AS o
    FROM billing_events
    WHERE type IN ('invoice.paid', 'invoice.payment_succeeded', 'charge.succeeded', 'charge.refunded')
),
inv_objs AS (
    SELECT e.*, coalesce(nullif(e.o.lines.data[1].price.id, ''), nullif(e.o.lines.data[1].plan.id, ''), '') AS price_id,
           coalesce(nullif(p.name, ''), '') AS product_name,
           CASE WHEN e.o.subscription_details.metadata IS NOT NULL THEN e.o.subscription_details.metadata ELSE e.o.metadata END AS meta
    FROM env e LEFT JOIN products p ON p.id = coalesce(e.o.lines.data[1].price.product, e.o.lines.data[1].plan.product)
    WHERE e.route = 'invoice' AND e.o.amount_paid > 0
),
inv_rows AS (
    SELECT envelope_id, received_at, meta, product_name AS name, 'invoice.paid' AS event_type,
           CASE WHEN o.billing_reason = 'subscription_create' THEN
                    CASE WHEN (o.lines.data[1].period IS NOT NULL AND coalesce(o.lines.data[1].plan.trial_period_days, 0) > 0)
                              OR coalesce(o.subscription_details.metadata['_sw_offer_kind'], '') = 'trial'
                         THEN 'trial_to_paid' ELSE 'new_subscription' END
                WHEN o.billing_reason IN ('manual', 'subscription_threshold') THEN 'one_time_purchase'
                ELSE 'renewal' END AS transaction_type,
           CAST(o.amount_paid / 100 AS DECIMAL(18, 6)) AS price,
           coalesce(nullif(upper(o.currency), ''), 'USD') AS currency,
           coalesce(nullif(price_id, ''), nullif(product_name, ''), '') AS product_id,
           coalesce(nullif(upper(o.account_country), ''), '') AS country_code,
           coalesce(o.created, env_created) * 1000 AS purchased_at_ms,
           coalesce(nullif(meta['gw_uid'], ''), nullif(meta['_sw_app_user_id'], ''), nullif(meta['handle'], ''),
                    nullif(o.customer, ''), '') AS app_user_id,
           coalesce(nullif(o.subscription, ''), nullif(o.customer, ''), nullif(o.id, ''), '') AS original_transaction_id,
           coalesce(env_livemode = false, false) AS is_sandbox,
           o.id AS stripe_dedupe_key
    FROM inv_objs
),
ch_objs AS (
    SELECT e.*, e.o.metadata AS meta, coalesce(e.o.metadata['plan'], '') AS plan
    FROM env e
    WHERE e.route = 'charge' AND e.o.status = 'succeeded' AND e.o.amount > 0 AND (e.o.invoice IS NULL OR e.o.invoice = '')
),
ch_rows AS (
    SELECT envelope_id, received_at, meta, o.description AS name, 'charge.succeeded' AS event_type,
           CASE WHEN plan <> '' THEN 'new_subscription' ELSE 'one_time_purchase' END AS transaction_type,
           CAST(o.amount / 100 AS DECIMAL(18, 6)) AS price,
           coalesce(nullif(upper(o.currency), ''), 'USD') AS currency,
           CASE WHEN plan <> '' THEN 'stripe_charge:' || plan ELSE coalesce(nullif(o.description, ''), '') END AS product_id,
           coalesce(nullif(upper(o.billing_details.address.country), ''), '') AS country_code,
           coalesce(o.created, env_created) * 1000 AS purchased_at_ms,
           coalesce(nullif(meta['gw_uid'], ''), nullif(meta['_sw_app_user_id'], ''), nullif(meta['handle'], ''),
                    nullif(o.customer, ''), '') AS app_user_id,
           coalesce(nullif(o.customer, ''), nullif(o.id, ''), '') AS original_transaction_id,
           coalesce(env_livemode = false, false) AS is_sandbox,
           o.id AS stripe_dedupe_key
    FROM ch_objs
),
rf_objs AS (
    SELECT e.*, i.id AS inv_id, i.subscription AS inv_subscription,
           coalesce(nullif(i.lines.data[1].price.id, ''), nullif(i.lines.data[1].plan.id, ''), '') AS inv_price_id,
           i.subscription_details.metadata AS inv_sub_meta, p.name AS product_name
    FROM env e
    LEFT JOIN invoices i ON i.id = e.o.invoice
    LEFT JOIN products p ON p.id = coalesce(i.lines.data[1].price.product, i.lines.data[1].plan.product)
    WHERE e.route = 'refund' AND (coalesce(e.o.refunded, false) OR coalesce(e.o.amount_refunded > 0, false))
),
rf_shaped AS (
    SELECT *,
           CASE WHEN inv_id IS NOT NULL AND inv_sub_meta IS NOT NULL THEN inv_sub_meta ELSE o.metadata END AS meta,
           coalesce(nullif(CASE WHEN inv_id IS NOT NULL THEN product_name END, ''), nullif(o.description, '')) AS ref_name
    FROM rf_objs
),
rf_rows AS (
    SELECT envelope_id, received_at, meta, ref_name AS name, 'charge.refunded' AS event_type, 'refund' AS transaction_type,
           CAST(-abs(CASE WHEN coalesce(o.amount_refunded, 0) <> 0 THEN o.amount_refunded ELSE o.amount END) / 100
                AS DECIMAL(18, 6)) AS price,
           coalesce(nullif(upper(o.currency), ''), 'USD') AS currency,
           coalesce(nullif(CASE WHEN inv_id IS NOT NULL THEN inv_price_id ELSE '' END, ''), nullif(ref_name, ''), '') AS product_id,
           coalesce(nullif(upper(o.billing_details.address.country), ''), '') AS country_code,
           coalesce(o.created, env_created) * 1000 AS purchased_at_ms,
           coalesce(nullif(meta['gw_uid'], ''), nullif(meta['_sw_app_user_id'], ''), nullif(meta['handle'], ''),
                    nullif(o.customer, ''), '') AS app_user_id,
           coalesce(nullif(CASE WHEN inv_id IS NOT NULL THEN inv_subscription END, ''), nullif(o.customer, ''),
                    nullif(o.id, ''), '') AS original_transaction_id,
           coalesce(env_livemode = false, false) AS is_sandbox,
           o.id AS stripe_dedupe_key
    FROM rf_shaped
),
mapped AS (
    SELECT *, envelope_id || '@' || CAST(received_at AS VARCHAR) AS row_key FROM (
        SELECT * FROM inv_rows UNION ALL SELECT * FROM ch_rows UNION ALL SELECT * FROM rf_rows
    )
),
objs AS (
    SELECT 'row' AS kind, row_key AS id, meta, name FROM mapped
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
),
cands AS (
    SELECT m.*, l.app_name FROM mapped m JOIN labeled l ON l.id = m.row_key
),
kept AS (
    SELECT c.* FROM cands c
    WHERE coalesce(c.stripe_dedupe_key, '') = ''
       OR (NOT EXISTS (SELECT 1 FROM ledger g WHERE g.stripe_dedupe_key = c.stripe_dedupe_key AND g.transaction_type = c.transaction_type)
           AND NOT EXISTS (SELECT 1 FROM cands e
                           WHERE e.stripe_dedupe_key = c.stripe_dedupe_key AND e.transaction_type = c.transaction_type
                             AND (e.received_at < c.received_at OR (e.received_at = c.received_at AND e.envelope_id < c.envelope_id))))
),
history AS (
    SELECT CAST(event_id AS VARCHAR) AS row_id, coalesce(original_transaction_id, '') AS otid, is_sandbox, received_at,
           transaction_type, price
    FROM ledger
    UNION ALL
    SELECT row_key, original_transaction_id, is_sandbox, received_at, transaction_type, price FROM kept
),
deliveries AS (
    SELECT DISTINCT ON (id, received_at) id, received_at, type, data.object AS o FROM billing_events
)
SELECT d.id AS envelope_id, d.received_at AS delivered_at, d.type,
       CASE WHEN d.type NOT IN ('invoice.paid', 'invoice.payment_succeeded', 'charge.succeeded', 'charge.refunded') THEN 'ignored_type'
            WHEN d.type IN ('invoice.paid', 'invoice.payment_succeeded') AND NOT coalesce(d.o.amount_paid > 0, false) THEN 'zero_invoice'
            WHEN d.type = 'charge.succeeded' AND coalesce(d.o.invoice, '') <> '' THEN 'invoiced_charge'
            WHEN d.type = 'charge.succeeded' AND (coalesce(d.o.amount = 0, false) OR NOT coalesce(d.o.status = 'succeeded', false))
                 THEN 'unsuccessful_charge'
            ELSE 'duplicate' END AS reason
FROM deliveries d
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.envelope_id = d.id AND k.received_at = d.received_at)
