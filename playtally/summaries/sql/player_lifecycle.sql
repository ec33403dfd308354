-- uses: flat_events
SELECT
    user_pseudo_id,
    min(event_datetime) AS first_seen,
    max(event_datetime) AS last_seen,
    count(DISTINCT event_params__ga_session_id) AS total_sessions,
    count(*) AS total_events,
    (max(event_date) - min(event_date))::INT AS lifetime_days,
    (DATE '2026-01-16' - max(event_date))::INT AS days_since_last_seen,
    days_since_last_seen >= 14 AS is_churned,
    lifetime_days >= 0 AS is_retained_1d,
    lifetime_days >= 7 AS is_retained_7d,
    lifetime_days >= 30 AS is_retained_30d,
    count(DISTINCT event_date) AS active_days,
    active_days >= 2 AS is_active_1d,
    active_days >= 7 AS is_active_7d,
    active_days >= 30 AS is_active_30d,
    last_seen >= TIMESTAMP '2026-01-15' AS is_active_yesterday,
    CASE
        WHEN is_churned THEN 'Bırakmış'
        WHEN DATE '2026-01-16' - min(event_date) < 7 THEN 'Yeni'
        WHEN days_since_last_seen < 7 THEN 'Aktif'
        ELSE 'dormant'
    END AS user_status
FROM flat_events
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
