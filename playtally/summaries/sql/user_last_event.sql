-- uses: enriched_events
SELECT
    user_pseudo_id,
    arg_max(event_date, event_no) FILTER (is_action) AS last_event_date,
    arg_max(event_name, event_no) FILTER (is_action) AS last_event_name
FROM (
    SELECT *, event_name NOT IN (
        'App Removed', 'App Data Cleared', 'App Updated', 'User Engagement', 'Screen Viewed', 'Firebase Campaign',
        'Starting Currencies'
    ) AS is_action
    FROM enriched_events
)
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
