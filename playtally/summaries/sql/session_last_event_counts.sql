-- uses: by_sessions
SELECT last_event_name, count(*) AS session_count FROM by_sessions GROUP BY last_event_name
