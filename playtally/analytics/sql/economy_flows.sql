-- uses: enriched_events
SELECT
    *,
    total_amount / nullif(sum(total_amount) OVER (PARTITION BY week_start, currency, direction), 0) AS week_share,
    sum(total_amount) OVER (PARTITION BY currency, direction, channel ORDER BY week_start) AS amount_to_date
FROM (
    SELECT
        date_trunc('week', event_date)::DATE AS week_start,
        event_params__currency_name AS currency,
        direction, channel,
        count(*) AS event_count,
        count(DISTINCT user_pseudo_id) AS player_count,
        coalesce(sum(amount), 0) AS total_amount
    FROM (
        SELECT *, 'earned' AS direction, event_params__where_its_earned AS channel, event_params__earned_amount AS amount
        FROM enriched_events WHERE event_name = 'Earned Virtual Currency'
        UNION ALL
        SELECT *, 'spent', event_params__spent_to, event_params__spent_amount
        FROM enriched_events WHERE event_name = 'Spent Virtual Currency'
    )
    GROUP BY ALL
)
