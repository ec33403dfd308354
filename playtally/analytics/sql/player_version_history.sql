-- uses: flat_events
SELECT
    user_pseudo_id,
    period_no::BIGINT AS period_no,
    app_info__version AS app_version,
    lag(app_info__version) OVER periods AS previous_version,
    min(event_datetime) AS valid_from,
    lead(min(event_datetime)) OVER periods AS valid_to,
    valid_to IS NULL AS is_current,
    count(*) AS event_count
FROM (
    SELECT *, count(*) FILTER (changes) OVER (PARTITION BY user_pseudo_id ORDER BY event_no) AS period_no
    FROM (
        SELECT
            *,
            app_info__version IS DISTINCT FROM lag(app_info__version) OVER (PARTITION BY user_pseudo_id ORDER BY event_no)
                AS changes
        FROM flat_events
        WHERE user_pseudo_id IS NOT NULL AND app_info__version IS NOT NULL
    )
)
GROUP BY user_pseudo_id, period_no, app_info__version
WINDOW periods AS (PARTITION BY user_pseudo_id ORDER BY period_no)
