-- uses: export_rows = unique_rows, enriched_events
SELECT
    question_address,
    count(*) AS attempt_count,
    count(seconds) AS solved_count,
    avg(seconds) AS mean_seconds,
    quantile_cont(seconds, 0.5) AS median_seconds,
    quantile_cont(seconds, 0.9) AS p90_seconds
FROM (
    SELECT
        event_name, question_address,
        CASE WHEN lead(event_name) OVER session = 'Question Completed' AND lead(question_address) OVER session = question_address
            THEN (lead(event_timestamp) OVER session - event_timestamp) / 1e6
        END AS seconds
    FROM enriched_events
    WHERE in_session AND event_name IN ('Question Started', 'Question Completed')
    WINDOW session AS (PARTITION BY user_pseudo_id, event_params__ga_session_id ORDER BY event_no)
)
WHERE event_name = 'Question Started' AND question_address IS NOT NULL
GROUP BY question_address
