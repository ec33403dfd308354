-- uses: enriched_events = processed_events, user_profile, user_last_event, user_event_counts, played_spans
SELECT
    user_profile.*,
    round_even(coalesce(played_micros, 0) / 6e7 * 100, 0) / 100 AS total_playtime_minutes,
    user_event_counts.* EXCLUDE (user_pseudo_id),
    last_event_date, last_event_name
FROM user_profile
JOIN user_event_counts USING (user_pseudo_id)
JOIN user_last_event USING (user_pseudo_id)
LEFT JOIN played_spans USING (user_pseudo_id)
