-- uses: by_date
SELECT event_date, unique_users, (sum(unique_users) OVER (ORDER BY event_date))::BIGINT AS cumulative_user_days
FROM by_date
