-- uses: flat_events
SELECT
    user_pseudo_id, inferred_session_id,
    min(event_datetime) AS start_time,
    max(event_datetime) AS end_time,
    count(*) AS event_count,
    count(DISTINCT event_params__ga_session_id) AS supplied_ids,
    count(*) FILTER (event_params__ga_session_id IS NULL) AS events_without_id
FROM (
    SELECT
        *,
        count(*) FILTER (pause IS NULL OR pause > 1800000000) OVER (PARTITION BY user_pseudo_id ORDER BY event_no)
            AS inferred_session_id
    FROM (
        SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_no) AS pause
        FROM flat_events
        WHERE user_pseudo_id IS NOT NULL AND event_name NOT IN ('app_remove', 'app_update', 'app_clear_data')
    )
)
GROUP BY user_pseudo_id, inferred_session_id
