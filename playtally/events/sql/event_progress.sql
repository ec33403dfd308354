-- uses: flat_events
SELECT
    event_no, user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    event_params__ga_session_id,
    own_tier IS NULL AS inherited,
    who AS event_params__character_name,
    tier AS event_params__current_tier,
    countdown AS event_params__current_qi,
    CASE WHEN who IS NOT NULL AND tier BETWEEN 1 AND 4 THEN sizes[tier] + 1 - countdown END
        AS event_params__current_question_index,
    (event_params__current_question_index + list_sum(sizes[:tier]) - sizes[tier])::BIGINT AS cumulative_question_index,
    coalesce(label, who) || ' - T: ' || tier || ' - Q: ' || event_params__current_question_index AS question_address
FROM (
    SELECT
        * EXCLUDE (event_params__character_name, event_params__current_tier, event_params__current_qi),
        event_params__current_tier AS own_tier,
        last_value(event_params__character_name IGNORE NULLS) OVER session AS who,
        last_value(event_params__current_tier IGNORE NULLS) OVER session AS tier,
        last_value(event_params__current_qi IGNORE NULLS) OVER session AS countdown,
        [CASE WHEN who = 't' THEN 12 ELSE 16 END, 12, 12, 10] AS sizes
    FROM flat_events
    WINDOW session AS (
        PARTITION BY user_pseudo_id, event_params__ga_session_id, CASE WHEN NOT in_session THEN event_no END
        ORDER BY event_no
    )
)
LEFT JOIN value_labels ON field_name = 'character_name' AND raw_value = who
