-- uses: errors_in_context
SELECT * EXCLUDE (event_no) FROM errors_in_context
