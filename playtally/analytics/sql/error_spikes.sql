-- uses: export_rows = unique_rows, flat_events
SELECT
    *,
    coalesce(sum(event_count) OVER week_before, 0)::BIGINT AS baseline_events,
    coalesce(sum(error_count) OVER week_before, 0)::BIGINT AS baseline_errors,
    (error_count / event_count) / (nullif(baseline_errors, 0) / baseline_events) AS rate_ratio,
    error_count >= 5 AND error_count * baseline_events > 2 * baseline_errors * event_count AS is_spike
FROM (
    SELECT platform, event_date, error_name, count(*) AS event_count, count(*) FILTER (event_name = error_name) AS error_count
    FROM (SELECT *, unnest(['app_exception', 'ad_load_failed']) AS error_name FROM flat_events)
    GROUP BY ALL
)
WINDOW week_before AS (
    PARTITION BY platform, error_name ORDER BY event_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
