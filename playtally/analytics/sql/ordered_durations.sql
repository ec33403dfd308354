-- uses: flat_events, timed_events
WITH measured AS (SELECT timed_events.*, platform FROM timed_events JOIN flat_events USING (event_no) WHERE in_session)
SELECT 'event_duration_seconds' AS measure, platform, event_duration_seconds AS seconds FROM measured
UNION ALL
SELECT 'session_duration_seconds', arg_min(platform, event_no), max(session_duration_seconds)
FROM measured
WHERE session_duration_seconds IS NOT NULL
GROUP BY user_pseudo_id, event_params__ga_session_id
ORDER BY seconds
