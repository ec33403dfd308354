-- uses: by_users
SELECT user_pseudo_id, wheel_impression, wheel_skips, wheel_spins FROM by_users
