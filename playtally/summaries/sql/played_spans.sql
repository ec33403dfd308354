-- uses: processed_events
SELECT user_pseudo_id, sum(micros) AS played_micros
FROM (
    SELECT user_pseudo_id, max(event_timestamp) - min(event_timestamp) AS micros
    FROM processed_events WHERE in_session GROUP BY user_pseudo_id, event_params__ga_session_id
)
GROUP BY user_pseudo_id
