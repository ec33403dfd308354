-- uses: list_entries
SELECT
    file_row, list_name, param_key,
    coalesce(
        nullif(slots.string_value, ''),
        nullif(slots.int_value, 0)::VARCHAR,
        nullif(slots.float_value, 0)::VARCHAR,
        slots.double_value::VARCHAR
    ) AS as_text,
    CASE WHEN isfinite(try_cast(as_text AS DOUBLE)) THEN try_cast(as_text AS DOUBLE) END AS as_real,
    CASE WHEN as_real = floor(as_real) THEN try_cast(as_text AS BIGINT) END AS as_integer
FROM list_entries
QUALIFY place = max(place) OVER (PARTITION BY file_row, list_name, param_key)
