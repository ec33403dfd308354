SELECT
    file_format,
    event_date,
    count(*) AS event_count,
    count(*) FILTER (event_params IS NULL) AS null_param_lists,
    coalesce(sum(len(event_params)), 0)::BIGINT AS param_entries,
    coalesce(sum(list_sum([length(entry.value.string_value) FOR entry IN event_params])), 0)::BIGINT AS text_chars,
    count(user_ltv) FILTER (file_format = 'jsonl' OR user_ltv.revenue IS NOT NULL OR user_ltv.currency IS NOT NULL)
        AS ltv_records,
    count(ecommerce) FILTER (
        file_format = 'jsonl' OR ecommerce.transaction_id IS NOT NULL OR ecommerce.purchase_revenue IS NOT NULL
    ) AS ecommerce_records,
    max(event_timestamp) AS last_timestamp
FROM (SELECT *, unnest(['jsonl', 'parquet']) AS file_format FROM game_events)
GROUP BY file_format, event_date
