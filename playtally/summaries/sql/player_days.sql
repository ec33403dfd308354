-- uses: flat_events
SELECT DISTINCT
    user_pseudo_id, event_date,
    min(event_date) OVER (PARTITION BY user_pseudo_id) AS first_date,
    (event_date - first_date)::INT AS day_offset
FROM flat_events
WHERE user_pseudo_id IS NOT NULL
