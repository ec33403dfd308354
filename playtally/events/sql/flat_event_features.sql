-- uses: processed_events
SELECT
    user_pseudo_id, event_params__ga_session_id, event_name, event_datetime, event_timestamp, event_date, event_time,
    ts_hour, ts_weekday, ts_is_weekend, ts_daytime_named, session_start_time, session_end_time,
    session_duration_seconds, session_duration_minutes, question_address, cumulative_question_index
FROM processed_events
