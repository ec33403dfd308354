SELECT
    *,
    row_number() OVER (ORDER BY event_datetime, event_name, file_row) AS event_no,
    user_pseudo_id IS NOT NULL AND event_params__ga_session_id IS NOT NULL AS in_session,
    epoch_us(event_datetime) AS event_timestamp,
    event_datetime::DATE AS event_date,
    strftime(event_datetime, '%H:%M:%S.%f') AS event_time,
    hour(event_datetime)::INT AS ts_hour,
    ['Pazartesi', 'Salı', 'Çarşamba', 'Perşembe', 'Cuma', 'Cumartesi', 'Pazar'][isodow(event_date)] AS ts_weekday,
    CASE WHEN isodow(event_date) >= 6 THEN 'Hafta Sonu' ELSE 'Hafta İçi' END AS ts_is_weekend,
    ['Gece', 'Sabah', 'Öğle', 'Akşam'][ts_hour // 6 + 1] AS ts_daytime_named,
    CASE WHEN in_session THEN min(event_datetime) OVER session END AS session_start_time,
    CASE WHEN in_session THEN max(event_datetime) OVER session END AS session_end_time,
    coalesce(epoch_us(session_end_time) - epoch_us(session_start_time), 0) / 1e6 AS session_duration_seconds,
    session_duration_seconds / 60 AS session_duration_minutes,
    event_params__character_name || ' - T: ' || event_params__current_tier
        || ' - Q: ' || event_params__current_question_index AS question_address,
    event_params__current_question_index + CASE
        WHEN event_params__character_name = (SELECT term FROM vocabulary WHERE slot = 'special_character_for_offsets')
        THEN CASE event_params__current_tier WHEN 2 THEN 12 WHEN 3 THEN 24 WHEN 4 THEN 36 ELSE 0 END
        ELSE CASE event_params__current_tier WHEN 2 THEN 16 WHEN 3 THEN 28 WHEN 4 THEN 40 ELSE 0 END
    END AS cumulative_question_index
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(event_datetime)) AS event_datetime), row_number() OVER () AS file_row
    FROM play_events
)
WINDOW session AS (PARTITION BY user_pseudo_id, event_params__ga_session_id)
