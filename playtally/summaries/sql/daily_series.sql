-- uses: by_date, cumulative_users
UNPIVOT (SELECT cumulative_users.*, new_users, unique_sessions, ads_watched FROM cumulative_users JOIN by_date USING (event_date))
ON COLUMNS(* EXCLUDE (event_date)) INTO NAME metric VALUE metric_value
