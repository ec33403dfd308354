-- uses: unique_rows
SELECT
    event_date,
    count(DISTINCT user_pseudo_id) AS active_players,
    count(*) FILTER (is_purchase) AS purchase_count,
    count(*) FILTER (event_name = 'ad_impression') AS ad_impressions,
    coalesce(sum(event_value_in_usd) FILTER (is_purchase), 0) AS purchase_revenue_usd,
    coalesce(sum(event_value_in_usd) FILTER (event_name = 'ad_impression'), 0) AS ad_revenue_usd,
    count(DISTINCT user_pseudo_id) FILTER (is_purchase) AS payers,
    count(DISTINCT user_pseudo_id) FILTER (event_timestamp = first_purchase) AS first_time_payers,
    (purchase_revenue_usd + ad_revenue_usd) / nullif(active_players, 0) AS revenue_per_active_player,
    sum(purchase_revenue_usd + ad_revenue_usd) OVER (ORDER BY event_date) AS revenue_to_date_usd
FROM (
    SELECT
        * REPLACE (make_timestamp(event_timestamp)::DATE AS event_date),
        event_name = 'in_app_purchase' AS is_purchase,
        min(event_timestamp) FILTER (is_purchase) OVER (PARTITION BY user_pseudo_id) AS first_purchase
    FROM unique_rows
)
GROUP BY event_date
