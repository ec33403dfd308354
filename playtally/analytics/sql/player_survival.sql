-- uses: flat_events, player_lifecycle
SELECT *, product(1 - churned_count / at_risk) OVER (PARTITION BY platform ORDER BY lifetime_days) AS survival
FROM (
    SELECT
        platform, lifetime_days,
        (sum(count(*)) OVER (PARTITION BY platform ORDER BY lifetime_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_churned) AS churned_count,
        count(*) FILTER (NOT is_churned) AS censored_count
    FROM player_lifecycle
    JOIN (SELECT user_pseudo_id, arg_min(platform, event_no) AS platform FROM flat_events GROUP BY ALL) USING (user_pseudo_id)
    GROUP BY platform, lifetime_days
)
