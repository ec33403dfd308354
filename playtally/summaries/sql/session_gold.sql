-- uses: enriched_events
SELECT
    user_pseudo_id, event_params__ga_session_id,
    coalesce(sum(event_params__gold) FILTER (event_name = 'Starting Currencies'), 0) AS gold_starting,
    coalesce(sum(event_params__earned_amount)
        FILTER (event_name = 'Earned Virtual Currency' AND event_params__currency_name = 'Gold'), 0) AS gold_gained,
    coalesce(sum(event_params__spent_amount)
        FILTER (event_name = 'Spent Virtual Currency' AND event_params__currency_name = 'Gold'), 0) AS gold_spent,
    gold_gained - gold_spent AS gold_delta,
    (gold_spent >= 2000 AND gold_spent > gold_starting + gold_gained)::INT AS is_depted_for_doll
FROM enriched_events
WHERE in_session
GROUP BY user_pseudo_id, event_params__ga_session_id
