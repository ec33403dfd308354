-- uses: gold_reconciliation, flat_events
SELECT
    *,
    greatest(
        peak_events_per_minute / 40, peak_answers_per_minute / 8, largest_unexplained_gold / 10000,
        peak_sessions_per_day / 15, peak_hours_per_day / 12
    ) AS score,
    concat_ws(
        ',',
        CASE WHEN peak_events_per_minute > 40 OR peak_answers_per_minute > 8 THEN 'bot_pace' END,
        CASE WHEN largest_unexplained_gold > 10000 THEN 'impossible_gold' END,
        CASE WHEN peak_sessions_per_day > 15 OR peak_hours_per_day > 12 THEN 'test_farm' END
    ) AS reasons,
    score > 1 AS is_abnormal
FROM (
    SELECT
        user_pseudo_id,
        count(*) AS event_count,
        max(events) AS peak_events_per_minute,
        max(answers) AS peak_answers_per_minute,
        max(sessions) AS peak_sessions_per_day,
        max(hours)::INT AS peak_hours_per_day,
        greatest(max(gold), 0) AS largest_unexplained_gold
    FROM (
        SELECT
            user_pseudo_id,
            count(*) OVER same_minute AS events,
            count(*) FILTER (event_name = 'question_completed') OVER same_minute AS answers,
            count(*) FILTER (event_name = 'session_start') OVER same_day AS sessions,
            count(DISTINCT hour(event_datetime)) FILTER (event_name NOT IN ('app_remove', 'app_update', 'app_clear_data'))
                OVER same_day AS hours
        FROM flat_events
        WHERE user_pseudo_id IS NOT NULL
        WINDOW
            same_minute AS (PARTITION BY user_pseudo_id, date_trunc('minute', event_datetime)),
            same_day AS (PARTITION BY user_pseudo_id, event_date)
    )
    LEFT JOIN (SELECT user_pseudo_id, max(unexplained_gold) AS gold FROM gold_reconciliation GROUP BY ALL) USING (user_pseudo_id)
    GROUP BY user_pseudo_id
)
