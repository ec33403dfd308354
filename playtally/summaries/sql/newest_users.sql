-- uses: by_users
SELECT (row_number() OVER (ORDER BY first_event_date DESC, user_pseudo_id))::INT AS list_position, *
FROM by_users
QUALIFY list_position <= 100
