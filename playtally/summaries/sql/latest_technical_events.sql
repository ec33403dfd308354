-- uses: errors_in_context
SELECT * EXCLUDE (event_no)
FROM errors_in_context
ORDER BY event_datetime DESC, user_pseudo_id NULLS LAST, event_no DESC
LIMIT 100
