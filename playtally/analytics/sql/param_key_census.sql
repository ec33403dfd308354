-- uses: list_entries
SELECT
    list_name, param_key,
    replace(list_name, 'user_properties', 'user') || '__' || replace(param_key, '.', '__') AS column_name,
    count(*) AS entry_count,
    count(DISTINCT file_row) AS event_count,
    count(slots.string_value) AS string_entries,
    count(slots.int_value) AS int_entries,
    count(slots.float_value) AS float_entries,
    count(slots.double_value) AS double_entries,
    count(*) FILTER (slots.string_value IS NULL AND coalesce(slots.int_value, slots.float_value, slots.double_value) IS NULL)
        AS empty_entries,
    make_timestamp(min(event_timestamp))::DATE AS first_date,
    make_timestamp(max(event_timestamp))::DATE AS last_date,
    count(*) OVER (PARTITION BY list_name, lower(param_key)) > 1 AS case_clash
FROM list_entries
GROUP BY list_name, param_key
