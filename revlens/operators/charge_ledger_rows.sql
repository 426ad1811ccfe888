-- Standalone billing charges (succeeded, non-zero, no invoice) as ledger sales.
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
