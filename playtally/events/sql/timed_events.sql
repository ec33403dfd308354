-- uses: flat_events, session_lengths
SELECT
    event_no, user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    event_params__ga_session_id,
    millis / 1000 AS session_duration_seconds,
    round_even(millis / 1000 / 60 * 100, 0) / 100 AS session_duration_minutes,
    round_even(millis / 1000 / 3600 * 1000, 0) / 1000 AS session_duration_hours,
    session_start_time,
    session_end_time,
    CASE WHEN in_session
        THEN round_even(coalesce(lead(event_timestamp) OVER session - event_timestamp, 0) / 1e6 * 1000, 0) / 1000
        ELSE 0
    END AS event_duration_seconds
FROM flat_events LEFT JOIN session_lengths USING (user_pseudo_id, event_params__ga_session_id)
WINDOW session AS (PARTITION BY user_pseudo_id, event_params__ga_session_id ORDER BY event_no)
