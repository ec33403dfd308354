-- uses: flat_events
SELECT
    ad_network, ad_unit_id,
    count(*) AS request_count,
    count(*) FILTER ('ad_load_failed' IN names) AS failed_count,
    count(*) FILTER ('ad_loaded' IN names) AS loaded_count,
    count(*) FILTER ('ad_displayed' IN names) AS displayed_count,
    count(*) FILTER ('ad_clicked' IN names) AS clicked_count,
    count(*) FILTER ('ad_rewarded' IN names) AS rewarded_count,
    loaded_count / request_count AS fill_rate,
    count(*) FILTER (list_has_all(names, ['ad_displayed', 'ad_rewarded'])) / nullif(displayed_count, 0) AS completion_rate
FROM (
    SELECT
        coalesce(arg_min(event_params__ad_network, event_no), 'Unknown/Missing') AS ad_network,
        coalesce(arg_min(event_params__ad_unit_id, event_no), 'Unknown/Missing') AS ad_unit_id,
        list(event_name) AS names
    FROM flat_events
    WHERE event_name IN ('ad_load_failed', 'ad_loaded', 'ad_displayed', 'ad_clicked', 'ad_rewarded', 'ad_closed')
        AND user_pseudo_id IS NOT NULL
        AND event_params__ad_id IS NOT NULL
    GROUP BY user_pseudo_id, event_params__ad_id
)
GROUP BY ad_network, ad_unit_id
