-- Production app events with the user id and price pulled out of their JSON strings.
SELECT event_id, app_id, name, ts, CAST(timezone('UTC', ts) AS DATE) AS day,
       coalesce(CASE WHEN json_valid(meta) THEN json_extract_string(meta, '$.appUserId') END, '') AS user_id,
       coalesce(TRY_CAST(CASE WHEN json_valid(props) THEN json_extract_string(props, '$.price') END AS DOUBLE), 0) AS price,
       coalesce(CASE WHEN json_valid(props) THEN json_extract_string(props, '$.original_app_user_id') END, '') AS original_app_user_id
FROM app_events
WHERE NOT is_sandbox
