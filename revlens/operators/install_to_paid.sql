-- Share of each recent install day's users who paid in the last week, per app and across all apps (app_id NULL).
WITH installs AS (
    SELECT DISTINCT app_id, CAST(timezone('UTC', ts) AS DATE) AS day,
           coalesce(json_extract_string(meta, '$.appUserId'), '') AS uid
    FROM app_events
    WHERE NOT is_sandbox AND name = 'app_install'
      AND CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2024-07-01' - 6 AND DATE '2024-07-01' - 4
),
payers AS (
    SELECT DISTINCT app_id, user_id AS uid
    FROM revenue_events
    WHERE NOT is_sandbox AND user_id IS NOT NULL AND user_id <> ''
      AND ts >= TIMESTAMPTZ '2024-06-24 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-02 00:00:00+00'
      AND ((name = 'initial_purchase' AND NOT coalesce(lower(period_type) = 'trial', false))
           OR (name = 'renewal' AND is_trial_conversion))
),
per_app AS (
    SELECT i.app_id, i.day, count(DISTINCT i.uid) AS new_users,
           count(DISTINCT i.uid) FILTER (WHERE i.uid <> '' AND EXISTS (
               SELECT 1 FROM payers p WHERE p.app_id = i.app_id AND p.uid = i.uid)) AS paid_users
    FROM installs i GROUP BY i.app_id, i.day
),
across AS (
    SELECT NULL::BIGINT AS app_id, i.day, count(DISTINCT i.uid) AS new_users,
           count(DISTINCT i.uid) FILTER (WHERE i.uid <> '' AND EXISTS (
               SELECT 1 FROM payers p WHERE p.uid = i.uid)) AS paid_users
    FROM installs i GROUP BY i.day
)
SELECT app_id, day, new_users, paid_users, 100.0 * paid_users / new_users AS paid_rate
FROM (SELECT * FROM per_app UNION ALL SELECT * FROM across)
