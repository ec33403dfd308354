-- uses: flat_events, session_lengths
SELECT
    user_pseudo_id,
    event_params__ga_session_id AS session_id,
    session_start_time,
    session_end_time,
    millis / 1000 AS session_duration_seconds,
    count(*) AS event_count,
    count(*) FILTER (event_name = 'question_completed') AS questions_completed,
    count(*) FILTER (event_name = 'ad_rewarded') AS ads_watched,
    arg_max(event_params__character_name, event_no) AS last_character
FROM flat_events JOIN session_lengths USING (user_pseudo_id, event_params__ga_session_id)
GROUP BY ALL
