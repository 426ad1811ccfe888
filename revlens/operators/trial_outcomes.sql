-- Paywall trials of the last 14 days with their best-priority outcome.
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
)
SELECT t.app_id, t.otid, t.trial_day,
       CASE o.best WHEN 1 THEN 'renewal' WHEN 2 THEN 'cancellation' WHEN 3 THEN 'billing_issue'
                   WHEN 4 THEN 'expiration' ELSE 'pending' END AS status
FROM trials t LEFT JOIN outcomes o ON o.app_id = t.app_id AND o.otid IS NOT DISTINCT FROM t.otid
