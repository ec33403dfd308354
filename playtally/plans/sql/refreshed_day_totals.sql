-- uses: export_rows = refreshed_rows, enriched_events
SELECT
    event_date,
    count(*) AS event_count,
    count(question_address) AS addressed_events,
    coalesce(sum(session_duration_seconds), 0) AS session_seconds,
    sum(event_duration_seconds) AS dwell_seconds
FROM enriched_events
GROUP BY event_date
