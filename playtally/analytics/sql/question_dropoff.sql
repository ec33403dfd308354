-- uses: enriched_events
SELECT
    question_address, character_name, tier, question_index,
    count(*) AS players_started,
    count(*) FILTER (solved) AS players_completed,
    count(*) FILTER (is_inactive AND last_question = question_address) AS players_quit,
    players_quit / players_started AS quit_rate
FROM (
    SELECT
        user_pseudo_id, question_address,
        event_params__character_name AS character_name,
        event_params__current_tier AS tier,
        event_params__current_question_index AS question_index,
        bool_or(event_name = 'Question Completed') AS solved
    FROM enriched_events WHERE question_address IS NOT NULL
    GROUP BY ALL HAVING bool_or(event_name = 'Question Started')
)
JOIN (
    SELECT
        user_pseudo_id,
        arg_max(question_address, event_no) FILTER (event_name = 'Question Started') AS last_question,
        DATE '2026-01-16' - max(event_date) > 7 AS is_inactive
    FROM enriched_events GROUP BY user_pseudo_id
) USING (user_pseudo_id)
GROUP BY question_address, character_name, tier, question_index
