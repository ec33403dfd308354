-- uses: flat_events
SELECT
    event_no, user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    event_datetime,
    event_date,
    strftime(event_datetime, '%H:%M:%S.%f') AS event_time,
    make_timestamp(event_previous_timestamp) AS event_previous_datetime,
    event_previous_datetime::DATE AS event_previous_date,
    strftime(event_previous_datetime, '%H:%M:%S.%f') AS event_previous_time,
    make_timestamp(user_first_touch_timestamp) AS event_first_touch_datetime,
    event_first_touch_datetime::DATE AS event_first_touch_date,
    strftime(event_first_touch_datetime, '%H:%M:%S.%f') AS event_first_touch_time,
    make_timestamp(first_open_millis * 1000) AS user__first_open_datetime,
    user__first_open_datetime::DATE AS user__first_open_date,
    strftime(user__first_open_datetime, '%H:%M:%S.%f') AS user__first_open_time,
    (event_timestamp - event_previous_timestamp) / 1e6 AS time_delta,
    device.time_zone_offset_seconds / 3600 AS device__time_zone_offset_hours,
    event_params__engagement_time_msec / 1000 AS event_params__engagement_time_seconds,
    event_server_timestamp_offset / 1000 AS event_server_delay_seconds,
    event_params__time_spent AS event_params__time_spent_seconds,
    dayname(event_date) AS ts_weekday,
    CASE WHEN isodow(event_date) >= 6 THEN 'Hafta Sonu' ELSE 'Hafta İçi' END AS ts_is_weekend,
    make_timestamp(event_timestamp + coalesce(device.time_zone_offset_seconds, 0) * 1000000) AS ts_local_time,
    hour(ts_local_time)::INT AS ts_hour,
    CASE
        WHEN ts_hour BETWEEN 6 AND 10 THEN 'Sabah'
        WHEN ts_hour BETWEEN 11 AND 13 THEN 'Öğle'
        WHEN ts_hour BETWEEN 14 AND 16 THEN 'Öğleden Sonra'
        WHEN ts_hour BETWEEN 17 AND 22 THEN 'Akşam'
        ELSE 'Gece'
    END AS ts_daytime_named
FROM flat_events
