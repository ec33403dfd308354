SELECT
    user_pseudo_id,
    max(CASE WHEN lower(
        COLUMNS('^event_params__(pp_accepted|video_start|video_finished|entered|shown|opened|return|closed|drag)$')
    ) IN ('true', '1', 'yes', 'y') THEN 1 ELSE 0 END) AS '\0'
FROM play_events
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
