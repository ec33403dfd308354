-- uses: by_questions
WITH ratios AS (
    UNPIVOT (
        SELECT
            event_params__character_name AS character_name,
            event_params__current_tier AS tier,
            event_params__current_question_index AS question_index,
            COLUMNS('_ratio$')
        FROM by_questions
    ) ON COLUMNS('_ratio$') INTO NAME metric VALUE ratio
)
SELECT
    metric, character_name, tier, question_index,
    coalesce(avg(ratio), 0) AS mean_ratio,
    (dense_rank() OVER (ORDER BY lower(character_name), character_name))::INT AS row_position,
    (dense_rank() OVER (ORDER BY tier, question_index))::INT AS column_position
FROM (
    SELECT metric, character_name, unnest((SELECT list(DISTINCT {tier: tier, question_index: question_index}) FROM ratios), recursive := TRUE)
    FROM (SELECT DISTINCT metric, character_name FROM ratios)
)
LEFT JOIN ratios USING (metric, character_name, tier, question_index)
GROUP BY metric, character_name, tier, question_index
