-- uses: processed_events
SELECT name || '_data.csv' AS file_name, row_count
FROM (
    UNPIVOT (
        SELECT
            count(*) AS processed,
            count(DISTINCT user_pseudo_id) AS by_users,
            count(DISTINCT user_pseudo_id) AS users_meta,
            count(DISTINCT (user_pseudo_id, event_params__ga_session_id)) FILTER (session_duration_seconds > 15)
                AS by_sessions,
            count(DISTINCT question_address || '/' || event_params__ga_session_id) AS by_questions,
            count(*) FILTER (
                event_name IN ('Ad Loaded', 'Ad Closed', 'Ad Displayed', 'Ad Rewarded', 'Ad Load Failed', 'Ad Clicked')
            ) AS by_ads,
            count(DISTINCT event_date) AS by_date,
            count(*) FILTER (event_name IN ('App Exception', 'Ad Load Failed')) AS technical_events
        FROM processed_events
    ) ON COLUMNS(*) INTO NAME name VALUE row_count
)
