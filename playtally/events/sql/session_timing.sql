-- uses: timed_events
SELECT * EXCLUDE (event_no) FROM timed_events
