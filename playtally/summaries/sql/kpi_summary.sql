-- uses: enriched_events, by_sessions, by_users, retention_rates
SELECT
    strftime(first_date, '%d.%m.%Y') AS date_from,
    strftime(last_date, '%d.%m.%Y') AS date_to,
    (last_date - first_date)::INT AS total_days,
    users AS total_users,
    coalesce(round_even(users / nullif(dates, 0) * 100, 0) / 100, 0) AS users_per_day,
    sessions AS total_sessions,
    coalesce(round_even(sessions / nullif(session_dates, 0) * 100, 0) / 100, 0) AS sessions_per_day,
    coalesce(round_even(sessions / nullif(users, 0) * 100, 0) / 100, 0) AS sessions_per_user,
    coalesce(round_even(mean_seconds / 60 * 100, 0) / 100, 0) AS average_session_duration,
    ads AS total_ads_viewed,
    coalesce(round_even(ads / nullif(users, 0) * 100, 0) / 100, 0) AS ads_per_user,
    coalesce(round_even(ads / nullif(users * dates, 0) * 100, 0) / 100, 0) AS ads_per_user_per_day,
    coalesce(round_even(ads / nullif(sessions, 0) * 100, 0) / 100, 0) AS ads_per_session,
    (SELECT retention_pct FROM retention_rates WHERE horizon_days = 1) AS retention_1_day_pct,
    (SELECT retention_pct FROM retention_rates WHERE horizon_days = 7) AS retention_7_day_pct,
    (SELECT retention_pct FROM retention_rates WHERE horizon_days = 30) AS retention_30_day_pct,
    crashes AS app_exceptions,
    coalesce(round_even(crashes / nullif(sessions, 0) * 100, 0) / 100, 0) AS app_exceptions_per_session,
    coalesce(round_even(ad_failures / nullif(sessions, 0) * 100, 0) / 100, 0) AS ad_load_failures_per_session,
    coalesce(round_even(tutored / nullif(users, 0) * 100, 0) / 100, 0) * 100 AS tutorial_completion_pct
FROM (
    SELECT
        min(event_date) AS first_date,
        max(event_date) AS last_date,
        count(DISTINCT event_date) AS dates,
        count(DISTINCT session_start_time::DATE) AS session_dates,
        count(DISTINCT user_pseudo_id) AS users,
        count(*) FILTER (event_name = 'Ad Rewarded') AS ads,
        count(*) FILTER (event_name = 'App Exception') AS crashes,
        count(*) FILTER (event_name = 'Ad Load Failed') AS ad_failures,
        (SELECT count(DISTINCT event_params__ga_session_id) FROM by_sessions) AS sessions,
        (SELECT avg(session_duration_seconds) FROM by_sessions) AS mean_seconds,
        (SELECT count(*) FROM by_users WHERE tutorial_completed >= 1) AS tutored
    FROM enriched_events
)
