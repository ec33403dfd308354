-- uses: by_users
SELECT
    user_pseudo_id, total_ads_watched, total_questions_answered, game_ended, tutorial_completed, second_session
FROM by_users
