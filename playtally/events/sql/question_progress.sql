-- uses: event_progress
SELECT * EXCLUDE (event_no, inherited) FROM event_progress
