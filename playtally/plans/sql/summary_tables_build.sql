-- uses: by_sessions, by_users, by_questions, by_ads, by_date, technical_events, most_active_users
SELECT 'by_sessions' AS table_name, count(*) AS row_count, coalesce(sum(ads_watched_count), 0)::BIGINT AS ads_watched
FROM by_sessions
UNION ALL SELECT 'by_users', count(*), coalesce(sum(total_ads_watched), 0)::BIGINT FROM by_users
UNION ALL SELECT 'by_questions', count(*), coalesce(sum(ads_watched), 0)::BIGINT FROM by_questions
UNION ALL SELECT 'by_ads', count(*), count(*) FILTER (event_name = 'Ad Rewarded') FROM by_ads
UNION ALL SELECT 'by_date', count(*), coalesce(sum(ads_watched), 0)::BIGINT FROM by_date
UNION ALL SELECT 'technical_events', count(*), NULL FROM technical_events
UNION ALL SELECT 'most_active_users', count(*), NULL FROM most_active_users
