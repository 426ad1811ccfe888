-- One row per line of each fetched spend report, with its 0-based position.
WITH lines AS (
    SELECT report_id, account, fetched_at, generate_subscripts(rows, 1) AS pos, unnest(rows) AS r
    FROM spend_reports
)
SELECT report_id, CAST(pos - 1 AS INTEGER) AS line, account, fetched_at,
       r.app AS app, r.day AS day, r.date AS date, r.country AS country, r.network AS network,
       r.network_cost AS network_cost
FROM lines
