-- uses: export_rows = unique_rows, flat_events
SELECT
    *,
    1 - crashed_sessions / session_count AS crash_free_rate,
    1 - sum(crashed_sessions) OVER (PARTITION BY app_version) / sum(session_count) OVER (PARTITION BY app_version)
        AS version_crash_free_rate
FROM (
    SELECT
        app_version, device_model,
        count(*) AS session_count,
        count(DISTINCT user_pseudo_id) AS player_count,
        sum(crashes)::BIGINT AS exception_count,
        sum(fatal)::BIGINT AS fatal_count,
        count(*) FILTER (crashes > 0) AS crashed_sessions,
        count(DISTINCT user_pseudo_id) FILTER (crashes > 0) AS crashed_players
    FROM (
        SELECT
            user_pseudo_id,
            arg_min(app_info__version, event_no) AS app_version,
            arg_min(device.mobile_model_name, event_no) AS device_model,
            count(*) FILTER (event_name = 'app_exception') AS crashes,
            count(*) FILTER (event_name = 'app_exception' AND lower(event_params__fatal) IN ('true', '1')) AS fatal
        FROM flat_events WHERE in_session GROUP BY user_pseudo_id, event_params__ga_session_id
    )
    GROUP BY app_version, device_model
)
