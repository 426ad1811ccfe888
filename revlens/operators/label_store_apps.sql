-- App name of each subscription webhook by ordered store-scope keyword rules, then the fixed fallbacks.
WITH s AS (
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
)
SELECT s.event_id,
       coalesce(m.label,
                CASE WHEN len(string_split(coalesce(s.pid, ''), '.')) >= 3
                     THEN nullif(string_split(s.pid, '.')[3], '') END,
                nullif(s.pid, ''), nullif(s.bid, ''), 'Unknown') AS app_name
FROM s LEFT JOIN matched m USING (event_id)
