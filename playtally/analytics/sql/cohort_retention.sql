-- uses: player_days
SELECT
    first_date AS cohort_date, day_offset::INT AS day_offset, cohort_size,
    count(user_pseudo_id) AS active_users,
    active_users / cohort_size AS retention
FROM (
    SELECT
        first_date,
        count(DISTINCT user_pseudo_id) AS cohort_size,
        unnest(generate_series(0, (SELECT max(event_date) FROM player_days) - first_date)) AS day_offset
    FROM player_days GROUP BY first_date
)
LEFT JOIN player_days USING (first_date, day_offset)
GROUP BY first_date, day_offset, cohort_size
