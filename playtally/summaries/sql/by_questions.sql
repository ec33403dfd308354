-- uses: question_counts
SELECT
    *,
    coalesce(round_even(answered_wrong / nullif(question_started, 0) * 1000, 0) / 1000, 0) AS wrong_answer_ratio,
    coalesce(round_even(ads_watched / nullif(question_started, 0) * 1000, 0) / 1000, 0) AS ads_watch_ratio,
    coalesce(round_even(alicin_used / nullif(question_started, 0) * 1000, 0) / 1000, 0) AS alicin_use_ratio,
    coalesce(round_even(coffee_used / nullif(question_started, 0) * 1000, 0) / 1000, 0) AS coffee_use_ratio,
    coalesce(round_even(cauldron_used / nullif(question_started, 0) * 1000, 0) / 1000, 0) AS cauldron_use_ratio,
    coalesce(round_even(scroll_opened / nullif(question_started, 0) * 1000, 0) / 1000, 0) AS scroll_use_ratio
FROM question_counts
