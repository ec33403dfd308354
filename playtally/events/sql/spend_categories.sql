-- uses: purchases
SELECT * EXCLUDE (event_no) FROM purchases
