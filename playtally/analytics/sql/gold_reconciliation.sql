-- uses: export_rows = unique_rows, enriched_events
WITH reports AS (
    SELECT
        user_pseudo_id, event_no, lag(event_no) OVER player AS previous_no,
        row_number() OVER player AS report_no,
        event_datetime AS report_time,
        event_params__gold AS reported_gold,
        lag(event_params__gold) OVER player AS previous_gold
    FROM enriched_events
    WHERE user_pseudo_id IS NOT NULL AND raw_event_name = 'start_currencies' AND event_params__gold IS NOT NULL
    WINDOW player AS (PARTITION BY user_pseudo_id ORDER BY event_no)
)
SELECT
    reports.user_pseudo_id, report_no, report_time, reported_gold, previous_gold,
    coalesce(sum(event_params__earned_amount) FILTER (raw_event_name = 'earn_virtual_currency'), 0) AS gold_gained,
    coalesce(sum(event_params__spent_amount) FILTER (raw_event_name = 'spend_virtual_currency'), 0) AS gold_spent,
    reported_gold - previous_gold - gold_gained + gold_spent AS unexplained_gold,
    abs(unexplained_gold) < 0.5 AS is_consistent
FROM reports
LEFT JOIN enriched_events AS flow
    ON flow.user_pseudo_id = reports.user_pseudo_id
    AND flow.event_no BETWEEN previous_no AND reports.event_no
    AND flow.event_params__currency_name = 'Gold'
WHERE report_no > 1
GROUP BY 1, 2, 3, 4, 5
