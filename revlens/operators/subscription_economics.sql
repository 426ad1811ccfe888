-- Per subscription: lifetime net proceeds and the proceeds of its first paid weekly-product event.
WITH ev AS (
    SELECT DISTINCT * FROM revenue_events
    WHERE NOT is_sandbox AND otid IS NOT NULL AND otid <> ''
),
weekly AS (
    SELECT app_id, otid, proceeds,
           row_number() OVER (PARTITION BY app_id, otid ORDER BY purchased_at, event_id) AS rn
    FROM ev
    WHERE name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'product_change')
      AND NOT is_refund AND proceeds > 0 AND lower(product_id) LIKE '%week%'
)
SELECT e.app_id, e.otid,
       CAST(coalesce(sum(e.proceeds) FILTER (WHERE e.name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'product_change')
                                             AND NOT e.is_refund), 0)
            - coalesce(sum(abs(e.proceeds)) FILTER (WHERE e.is_refund), 0) AS DECIMAL(18, 6)) AS net,
       CAST(max(w.proceeds) AS DECIMAL(18, 6)) AS weekly_price
FROM ev e LEFT JOIN weekly w ON w.app_id = e.app_id AND w.otid = e.otid AND w.rn = 1
GROUP BY e.app_id, e.otid
