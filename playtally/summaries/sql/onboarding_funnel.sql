-- uses: users_meta
SELECT
    *,
    funnel_count / nullif(lag(funnel_count, 1, player_count) OVER (PARTITION BY start_version ORDER BY step_no), 0) AS step_rate,
    funnel_count / player_count AS overall_rate
FROM (
    SELECT
        start_version,
        step_no::INT AS step_no,
        [
            'pp_accepted', 'video_start', 'video_finished', 'entered', 'shown', 'opened', 'return', 'closed', 'drag',
            'answered_first_question', 'second_session_started', 'second_day_active'
        ][step_no] AS step_name,
        count(*) AS player_count,
        count(*) FILTER (flags[step_no] = 1) AS met_count,
        count(*) FILTER (list_min(flags[:step_no]) = 1) AS funnel_count
    FROM (
        SELECT
            start_version,
            [
                event_params__pp_accepted, event_params__video_start, event_params__video_finished, event_params__entered,
                event_params__shown, event_params__opened, event_params__return, event_params__closed, event_params__drag,
                answered_first_question, second_session_started, second_day_active
            ] AS flags,
            unnest(range(1, 13)) AS step_no
        FROM users_meta
    )
    GROUP BY ALL
)
