SELECT
    export_date, days_late,
    count(*) AS event_count,
    sum(copies - 1)::BIGINT AS extra_copies,
    sum(count(*)) OVER (PARTITION BY export_date ORDER BY days_late) / sum(count(*)) OVER (PARTITION BY export_date)
        AS complete_share
FROM (
    SELECT min(own_day) AS export_date, (min(arrival_day) - min(own_day))::INT AS days_late, count(*) AS copies
    FROM (
        SELECT
            *,
            try_strptime(event_date, '%Y%m%d')::DATE AS own_day,
            try_strptime(right(table_id, 8), '%Y%m%d')::DATE AS arrival_day
        FROM game_events
    )
    WHERE own_day IS NOT NULL AND arrival_day IS NOT NULL
    GROUP BY user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index
)
GROUP BY export_date, days_late
