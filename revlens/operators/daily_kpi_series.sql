-- Dense seven-day KPI series per app (and all apps) for trials, the install funnel and install-to-paid, each at its own lag.
WITH trial_src AS (
WITH ev AS (
    SELECT DISTINCT * FROM revenue_events WHERE NOT is_sandbox
),
trials AS (
    SELECT DISTINCT app_id, otid, CAST(timezone('UTC', ts) AS DATE) AS trial_day
    FROM ev
    WHERE name = 'initial_purchase' AND lower(period_type) = 'trial' AND paywall_id > 0
      AND CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2024-07-01' - 13 AND DATE '2024-07-01'
),
outcomes AS (
    SELECT app_id, otid,
           min(CASE WHEN name = 'renewal' AND is_trial_conversion THEN 1
                    WHEN name = 'cancellation' AND lower(period_type) = 'trial' THEN 2
                    WHEN name = 'billing_issue' AND lower(period_type) = 'trial' THEN 3
                    WHEN name = 'expiration' AND lower(period_type) = 'trial' THEN 4 END) AS best
    FROM ev
    WHERE ts >= TIMESTAMPTZ '2024-06-18 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-09 00:00:00+00'
    GROUP BY app_id, otid
),
per_trial AS (
    SELECT t.app_id, t.trial_day, o.best
    FROM trials t LEFT JOIN outcomes o ON o.app_id = t.app_id AND o.otid IS NOT DISTINCT FROM t.otid
)
SELECT app_id, trial_day, count(*) AS starts,
       count(*) FILTER (WHERE best = 1) AS conversions,
       count(*) FILTER (WHERE best = 2) AS cancellations,
       count(*) FILTER (WHERE best = 3) AS billing_retry,
       count(*) FILTER (WHERE best = 4) AS expirations,
       count(*) FILTER (WHERE best IS NULL) AS pending,
       100.0 * count(*) FILTER (WHERE best = 1) / count(*) AS conversion_rate,
       100.0 * count(*) FILTER (WHERE best = 2) / count(*) AS cancellation_rate,
       100.0 * count(*) FILTER (WHERE best = 3) / count(*) AS billing_rate
FROM per_trial GROUP BY app_id, trial_day
),
funnel_src AS (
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
),
paid_src AS (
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
),
vals AS (
    SELECT app_id, 'trial' AS series, trial_day AS day, 'starts' AS metric, CAST(starts AS DOUBLE) AS value FROM trial_src
    UNION ALL
    SELECT app_id, 'trial' AS series, trial_day AS day, 'conversions' AS metric, CAST(conversions AS DOUBLE) AS value FROM trial_src
    UNION ALL
    SELECT app_id, 'trial' AS series, trial_day AS day, 'cancellations' AS metric, CAST(cancellations AS DOUBLE) AS value FROM trial_src
    UNION ALL
    SELECT app_id, 'trial' AS series, trial_day AS day, 'billing_retry' AS metric, CAST(billing_retry AS DOUBLE) AS value FROM trial_src
    UNION ALL
    SELECT app_id, 'trial' AS series, trial_day AS day, 'expirations' AS metric, CAST(expirations AS DOUBLE) AS value FROM trial_src
    UNION ALL
    SELECT app_id, 'trial' AS series, trial_day AS day, 'pending' AS metric, CAST(pending AS DOUBLE) AS value FROM trial_src
    UNION ALL
    SELECT app_id, 'trial' AS series, trial_day AS day, 'conversion_rate' AS metric, CAST(conversion_rate AS DOUBLE) AS value FROM trial_src
    UNION ALL
    SELECT app_id, 'trial' AS series, trial_day AS day, 'cancellation_rate' AS metric, CAST(cancellation_rate AS DOUBLE) AS value FROM trial_src
    UNION ALL
    SELECT app_id, 'trial' AS series, trial_day AS day, 'billing_rate' AS metric, CAST(billing_rate AS DOUBLE) AS value FROM trial_src
    UNION ALL
    SELECT app_id, 'funnel' AS series, day AS day, 'new_users' AS metric, CAST(new_users AS DOUBLE) AS value FROM funnel_src
    UNION ALL
    SELECT app_id, 'funnel' AS series, day AS day, 'paywalled_users' AS metric, CAST(paywalled_users AS DOUBLE) AS value FROM funnel_src
    UNION ALL
    SELECT app_id, 'funnel' AS series, day AS day, 'trial_users' AS metric, CAST(trial_users AS DOUBLE) AS value FROM funnel_src
    UNION ALL
    SELECT app_id, 'funnel' AS series, day AS day, 'paywall_rate' AS metric, CAST(paywall_rate AS DOUBLE) AS value FROM funnel_src
    UNION ALL
    SELECT app_id, 'funnel' AS series, day AS day, 'trial_rate' AS metric, CAST(trial_rate AS DOUBLE) AS value FROM funnel_src
    UNION ALL
    SELECT app_id, 'paid' AS series, day AS day, 'new_users' AS metric, CAST(new_users AS DOUBLE) AS value FROM paid_src
    UNION ALL
    SELECT app_id, 'paid' AS series, day AS day, 'paid_users' AS metric, CAST(paid_users AS DOUBLE) AS value FROM paid_src
    UNION ALL
    SELECT app_id, 'paid' AS series, day AS day, 'paid_rate' AS metric, CAST(paid_rate AS DOUBLE) AS value FROM paid_src
),
apps AS (
    SELECT DISTINCT app_id FROM (
        SELECT app_id FROM trial_src UNION ALL SELECT app_id FROM funnel_src UNION ALL SELECT app_id FROM paid_src
    ) WHERE app_id IS NOT NULL
),
spans AS (
    SELECT * FROM (VALUES ('trial', DATE '2024-06-22', DATE '2024-06-28'), ('funnel', DATE '2024-06-25', DATE '2024-07-01'), ('paid', DATE '2024-06-21', DATE '2024-06-27')) AS t(series, first_day, last_day)
),
metrics AS (
    SELECT * FROM (VALUES
        ('trial', 'starts', true),
        ('trial', 'conversions', true),
        ('trial', 'cancellations', true),
        ('trial', 'billing_retry', true),
        ('trial', 'expirations', true),
        ('trial', 'pending', true),
        ('trial', 'conversion_rate', false),
        ('trial', 'cancellation_rate', false),
        ('trial', 'billing_rate', false),
        ('funnel', 'new_users', true),
        ('funnel', 'paywalled_users', true),
        ('funnel', 'trial_users', true),
        ('funnel', 'paywall_rate', false),
        ('funnel', 'trial_rate', false),
        ('paid', 'new_users', true),
        ('paid', 'paid_users', true),
        ('paid', 'paid_rate', false)
    ) AS t(series, metric, is_count)
),
slices AS (
    SELECT a.app_id, s.series FROM apps a JOIN spans s ON s.series IS NOT NULL
    UNION ALL
    SELECT NULL::BIGINT, series FROM spans WHERE series <> 'trial'
),
grid AS (
    SELECT sl.app_id, sl.series, CAST(d.day AS DATE) AS day, m.metric, m.is_count
    FROM slices sl
    JOIN spans s ON s.series = sl.series
    JOIN metrics m ON m.series = sl.series
    JOIN (SELECT unnest(generate_series(DATE '2024-06-21', DATE '2024-07-01', INTERVAL 1 DAY)) AS day) d
      ON CAST(d.day AS DATE) BETWEEN s.first_day AND s.last_day
),
dense AS (
    SELECT g.app_id, g.series, g.day, g.metric,
           CASE WHEN g.is_count THEN coalesce(v.value, 0) ELSE v.value END AS value
    FROM grid g
    LEFT JOIN vals v ON v.app_id IS NOT DISTINCT FROM g.app_id AND v.series = g.series AND v.day = g.day AND v.metric = g.metric
)
SELECT app_id, series, day, metric, value FROM dense
