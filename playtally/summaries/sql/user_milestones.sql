-- uses: users_meta
SELECT
    user_pseudo_id, answered_first_question, answered_second_question, answered_third_question, saw_mi,
    passed_10_min, answered_ten_questions, second_session_started, second_day_active
FROM users_meta
