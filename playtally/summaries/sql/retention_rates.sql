-- uses: player_days
SELECT *, coalesce(round_even(100 * retained_users / nullif(total_users, 0) * 100, 0) / 100, 0) AS retention_pct
FROM (
    SELECT
        horizon_days,
        (SELECT count(*) FROM player_days WHERE day_offset = horizon_days) AS retained_users,
        (SELECT count(DISTINCT user_pseudo_id) FROM player_days) AS total_users
    FROM (VALUES (1), (7), (30)) AS horizons (horizon_days)
)
