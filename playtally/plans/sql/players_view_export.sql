-- uses: enriched_events, player_lifecycle
SELECT
    event_name, user_pseudo_id, event_date, event_params__ga_session_id AS session_id,
    geo__country AS country, app_info__version AS app_version, player_lifecycle.* EXCLUDE (user_pseudo_id)
FROM enriched_events JOIN player_lifecycle USING (user_pseudo_id)
