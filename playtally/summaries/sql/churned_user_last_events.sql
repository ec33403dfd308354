-- uses: user_last_event
SELECT last_event_name, count(*) AS user_count
FROM user_last_event
WHERE DATE '2026-01-16' - last_event_date > 7
GROUP BY last_event_name
