-- Refund-adjusted mean net proceeds per weekly renewal over 90 days, per app and geo, with the app-wide fallback.
WITH ev AS (
    SELECT DISTINCT * FROM revenue_events WHERE NOT is_sandbox
),
apps_seen AS (
    SELECT DISTINCT app_id FROM ev
),
geos AS (
    SELECT 'all' AS geo UNION ALL SELECT 'US' UNION ALL SELECT 'GB'
),
weekly AS (
    SELECT * FROM ev
    WHERE purchased_at >= TIMESTAMPTZ '2024-04-02 12:00:00+00' AND lower(product_id) LIKE '%week%'
),
stats AS (
    SELECT a.app_id, g.geo,
           count(w.event_id) FILTER (WHERE w.name = 'renewal' AND NOT w.is_refund AND w.proceeds > 0) AS n,
           coalesce(sum(w.proceeds) FILTER (WHERE w.name = 'renewal' AND NOT w.is_refund AND w.proceeds > 0), 0)
             - coalesce(sum(abs(w.proceeds)) FILTER (WHERE w.is_refund), 0) AS net
    FROM apps_seen a CROSS JOIN geos g
    LEFT JOIN weekly w ON w.app_id = a.app_id AND (g.geo = 'all' OR w.country_code = g.geo)
    GROUP BY a.app_id, g.geo
),
means AS (
    -- Half-up rounding to thousandths in exact integer arithmetic on micro-units.
    SELECT app_id, geo, n,
           CASE WHEN n > 0 THEN (2 * CAST(net * 1000000 AS HUGEINT) + n * 1000) // (2 * n * 1000) END AS thousandths
    FROM stats
),
valid AS (
    SELECT *, n >= 30 AND thousandths > 0 AS ok FROM means
)
SELECT v.app_id, v.geo,
       CAST(CASE WHEN v.ok THEN v.thousandths WHEN a.ok THEN a.thousandths END / 1000.0 AS DECIMAL(18, 3)) AS value,
       CASE WHEN v.ok THEN v.n WHEN a.ok THEN a.n ELSE 0 END AS n,
       CASE WHEN v.ok THEN CASE WHEN v.geo = 'all' THEN 'app' ELSE 'app_geo' END
            WHEN a.ok THEN 'app_fallback' END AS source
FROM valid v JOIN valid a ON a.app_id = v.app_id AND a.geo = 'all'
