-- uses: flat_events
SELECT
    user_pseudo_id, first_seen,
    answers[1] AS first_answer_at, answers[2] AS second_answer_at, answers[3] AS third_answer_at,
    answers[10] AS tenth_answer_at, tutorial_at, sessions[2] AS second_session_at
FROM (
    SELECT
        user_pseudo_id,
        min(event_datetime) AS first_seen,
        min(event_datetime) FILTER (event_params__tutorial_video = 'tutorial_video') AS tutorial_at
    FROM flat_events WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
)
LEFT JOIN (
    SELECT user_pseudo_id, list_sort(list(event_datetime)) AS answers
    FROM (
        SELECT DISTINCT user_pseudo_id, event_datetime, event_bundle_sequence_id, batch_event_index
        FROM flat_events WHERE event_name = 'question_completed'
    )
    GROUP BY user_pseudo_id
) USING (user_pseudo_id)
LEFT JOIN (
    SELECT user_pseudo_id, list_sort(list(began)) AS sessions
    FROM (
        SELECT user_pseudo_id, min(event_datetime) AS began
        FROM flat_events WHERE in_session GROUP BY user_pseudo_id, event_params__ga_session_id
    )
    GROUP BY user_pseudo_id
) USING (user_pseudo_id)
