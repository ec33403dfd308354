-- uses: user_profiles_extended, played_spans, user_conversion_flags, user_video_flags
SELECT
    user_conversion_flags.*,
    (question_completed >= 1)::INT AS answered_first_question,
    (question_completed >= 2)::INT AS answered_second_question,
    (question_completed >= 3)::INT AS answered_third_question,
    (total_characters_opened >= 2)::INT AS saw_mi,
    (coalesce(played_micros, 0) >= 600000000)::INT AS passed_10_min,
    (question_completed >= 10)::INT AS answered_ten_questions,
    (total_sessions >= 2)::INT AS second_session_started,
    coalesce(last_event_date > first_event_date, FALSE)::INT AS second_day_active,
    tutorial_completed, wecolme_video_played, start_version
FROM user_conversion_flags
JOIN user_video_flags USING (user_pseudo_id)
JOIN user_profiles_extended USING (user_pseudo_id)
LEFT JOIN played_spans USING (user_pseudo_id)
