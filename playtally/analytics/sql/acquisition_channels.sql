-- uses: export_rows = unique_rows, flat_events
SELECT
    channel.source AS source, channel.medium AS medium, channel.name AS campaign,
    count(DISTINCT user_pseudo_id) AS player_count,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'in_app_purchase') AS payer_count,
    count(DISTINCT user_pseudo_id) FILTER (day_offset = 1) AS retained_1d,
    count(DISTINCT user_pseudo_id) FILTER (day_offset = 7) AS retained_7d,
    coalesce(sum(event_value_in_usd), 0) AS revenue_usd,
    coalesce(sum(event_value_in_usd) FILTER (day_offset <= 6), 0) AS revenue_7d_usd,
    revenue_usd / player_count AS revenue_per_player
FROM (
    SELECT
        *,
        arg_min(traffic_source, event_no) FILTER (traffic_source.source IS NOT NULL) OVER player AS channel,
        event_date - min(event_date) OVER player AS day_offset
    FROM flat_events
    WHERE user_pseudo_id IS NOT NULL
    WINDOW player AS (PARTITION BY user_pseudo_id)
)
GROUP BY 1, 2, 3
