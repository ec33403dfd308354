-- uses: flat_events
SELECT
    display.user_pseudo_id,
    display.event_params__ad_id AS ad_id,
    display.event_datetime AS displayed_at,
    min(reward.event_datetime) AS rewarded_at,
    min(reward.event_timestamp - display.event_timestamp) / 1e6 AS wait_seconds
FROM flat_events AS display
LEFT JOIN flat_events AS reward
    ON reward.event_name = 'ad_rewarded'
    AND reward.user_pseudo_id = display.user_pseudo_id
    AND reward.event_params__ad_id = display.event_params__ad_id
    AND reward.event_timestamp - display.event_timestamp BETWEEN 0 AND 120000000
WHERE display.event_name = 'ad_displayed' AND display.user_pseudo_id IS NOT NULL AND display.event_params__ad_id IS NOT NULL
GROUP BY ALL
