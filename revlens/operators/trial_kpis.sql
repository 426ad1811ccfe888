-- Daily trial starts per app with the count in each outcome status and the three rates.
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
