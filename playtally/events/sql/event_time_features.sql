-- uses: event_times
SELECT * EXCLUDE (event_no) FROM event_times
