WITH RECURSIVE
links AS (SELECT DISTINCT user_pseudo_id, user_id FROM game_events WHERE user_pseudo_id IS NOT NULL AND user_id <> ''),
players AS (
    SELECT user_pseudo_id, make_timestamp(min(event_timestamp))::DATE AS first_date
    FROM game_events WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
),
reachable (origin, user_pseudo_id) AS (
    SELECT user_pseudo_id, user_pseudo_id FROM players
    UNION
    SELECT origin, other.user_pseudo_id
    FROM reachable JOIN links USING (user_pseudo_id) JOIN links AS other ON other.user_id = links.user_id
)
SELECT
    origin AS user_pseudo_id,
    min(reachable.user_pseudo_id) AS group_id,
    count(DISTINCT reachable.user_pseudo_id) AS group_players,
    count(DISTINCT user_id) AS group_accounts,
    min(first_date) AS group_first_date
FROM reachable JOIN players USING (user_pseudo_id) LEFT JOIN links USING (user_pseudo_id)
GROUP BY origin
