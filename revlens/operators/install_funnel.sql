-- Daily install funnel for the last seven days, per app and across all apps (app_id NULL).
WITH installs AS (
    SELECT DISTINCT app_id, CAST(timezone('UTC', ts) AS DATE) AS day,
           coalesce(json_extract_string(meta, '$.appUserId'), '') AS uid
    FROM app_events
    WHERE NOT is_sandbox AND name = 'app_install'
      AND CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2024-07-01' - 6 AND DATE '2024-07-01'
),
opens AS (
    SELECT DISTINCT app_id, CAST(timezone('UTC', ts) AS DATE) AS day,
           coalesce(json_extract_string(meta, '$.appUserId'), '') AS uid
    FROM app_events
    WHERE NOT is_sandbox AND name = 'paywall_open'
),
trials AS (
    SELECT DISTINCT app_id, CAST(timezone('UTC', ts) AS DATE) AS day, user_id AS uid
    FROM revenue_events
    WHERE NOT is_sandbox AND name = 'initial_purchase' AND lower(period_type) = 'trial' AND paywall_id > 0
),
per_app AS (
    SELECT i.app_id, i.day, count(DISTINCT i.uid) AS new_users,
           count(DISTINCT i.uid) FILTER (WHERE i.uid <> '' AND EXISTS (
               SELECT 1 FROM opens o WHERE o.app_id = i.app_id AND o.day = i.day AND o.uid = i.uid)) AS paywalled_users,
           count(DISTINCT i.uid) FILTER (WHERE i.uid <> '' AND EXISTS (
               SELECT 1 FROM trials t WHERE t.app_id = i.app_id AND t.day = i.day AND t.uid = i.uid)) AS trial_users
    FROM installs i GROUP BY i.app_id, i.day
),
across AS (
    SELECT NULL::BIGINT AS app_id, i.day, count(DISTINCT i.uid) AS new_users,
           count(DISTINCT i.uid) FILTER (WHERE i.uid <> '' AND EXISTS (
               SELECT 1 FROM opens o WHERE o.day = i.day AND o.uid = i.uid)) AS paywalled_users,
           count(DISTINCT i.uid) FILTER (WHERE i.uid <> '' AND EXISTS (
               SELECT 1 FROM trials t WHERE t.day = i.day AND t.uid = i.uid)) AS trial_users
    FROM installs i GROUP BY i.day
),
counted AS (
    SELECT * FROM per_app UNION ALL SELECT * FROM across
)
SELECT app_id, day, new_users, paywalled_users, trial_users,
       100.0 * paywalled_users / new_users AS paywall_rate, 100.0 * trial_users / new_users AS trial_rate
FROM counted
