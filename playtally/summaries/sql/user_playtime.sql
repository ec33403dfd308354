-- uses: by_users
SELECT user_pseudo_id, total_playtime_minutes, passed_10_min FROM by_users
