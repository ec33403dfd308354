-- uses: enriched_events
WITH
leavers AS (
    SELECT
        user_pseudo_id,
        min(event_no) FILTER (event_name = 'App Removed') AS removal_no,
        min(event_date) FILTER (event_name = 'App Removed') - min(event_date) AS days
    FROM enriched_events WHERE user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id HAVING removal_no IS NOT NULL
),
changes AS (
    SELECT user_pseudo_id, event_no, event_name
    FROM enriched_events JOIN leavers USING (user_pseudo_id)
    WHERE event_no < removal_no AND event_name NOT IN (
        'App Removed', 'App Data Cleared', 'App Updated', 'User Engagement', 'Screen Viewed', 'Firebase Campaign',
        'Starting Currencies', 'Earned Virtual Currency'
    )
    QUALIFY event_name IS DISTINCT FROM lag(event_name) OVER (PARTITION BY user_pseudo_id ORDER BY event_no)
)
SELECT
    coalesce(array_to_string(list_reverse(latest_first[:3]), ' > '), '') AS exit_path,
    count(*) AS player_count,
    count(*) / sum(count(*)) OVER () AS share,
    avg(days) AS mean_days_to_removal
FROM leavers
LEFT JOIN (SELECT user_pseudo_id, list(event_name ORDER BY event_no DESC) AS latest_first FROM changes GROUP BY ALL)
    USING (user_pseudo_id)
GROUP BY 1
