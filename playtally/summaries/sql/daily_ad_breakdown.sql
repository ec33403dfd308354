-- uses: flat_events
WITH mentions AS (
    SELECT
        event_date,
        unnest(['nwk_' || event_params__ad_network, 'unt_' || event_params__ad_unit_id, 'ins_' || event_params__ad_instance])
            AS column_name
    FROM flat_events
)
SELECT event_date, column_name, count(mentions.column_name) AS event_count
FROM (
    SELECT event_date, unnest((SELECT list(DISTINCT column_name) FROM mentions WHERE column_name IS NOT NULL)) AS column_name
    FROM (SELECT DISTINCT event_date FROM flat_events)
)
LEFT JOIN mentions USING (event_date, column_name)
GROUP BY event_date, column_name
