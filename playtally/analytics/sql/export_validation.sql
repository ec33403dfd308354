-- uses: export_rows, flat_events
SELECT table_id, finding, count(*) FILTER (found) AS row_count, row_count / count(*) AS share
FROM (
    UNPIVOT (
        SELECT
            flat.table_id,
            flat.user_pseudo_id IS NULL AS no_player,
            coalesce(len(event_params), 0) = 0 AS no_params,
            event_params__ga_session_id IS NULL AS no_session,
            coalesce(list_unique(keys) < list_count(keys), FALSE) AS repeated_key,
            flat.device IS NULL AS no_device,
            coalesce(event_params__current_tier NOT BETWEEN 1 AND 4, FALSE) AS bad_tier,
            event_datetime < TIMESTAMP '2025-11-20' AS before_start,
            no_player OR no_params OR no_session OR repeated_key OR no_device OR bad_tier OR before_start AS quarantined,
            NOT quarantined AS clean
        FROM flat_events AS flat
        JOIN (SELECT file_row, event_params, [entry.key FOR entry IN event_params] AS keys FROM export_rows) USING (file_row)
    ) ON COLUMNS(* EXCLUDE (table_id)) INTO NAME finding VALUE found
)
GROUP BY table_id, finding
