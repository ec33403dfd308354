-- uses: session_lengths
SELECT user_pseudo_id, sum(centiseconds) / 100 AS session_duration_seconds
FROM session_lengths
WHERE millis > 10000
GROUP BY user_pseudo_id
ORDER BY session_duration_seconds DESC, user_pseudo_id
LIMIT 100
