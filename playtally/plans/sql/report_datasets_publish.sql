-- uses: daily_series, churned_user_last_events, newest_users, session_duration_histogram, session_last_event_counts, question_heatmaps, by_ads, latest_technical_events
SELECT 'kpi_summary' AS dataset, 'main' AS page, 1::BIGINT AS row_count
UNION ALL SELECT 'daily_series', 'users', count(*) FROM daily_series
UNION ALL SELECT 'churned_user_last_events', 'users', count(*) FROM churned_user_last_events
UNION ALL SELECT 'newest_users', 'users', count(*) FROM newest_users
UNION ALL SELECT 'session_duration_histogram', 'sessions', count(*) FROM session_duration_histogram
UNION ALL SELECT 'session_last_event_counts', 'sessions', count(*) FROM session_last_event_counts
UNION ALL SELECT 'question_heatmaps', 'questions', count(*) FROM question_heatmaps
UNION ALL SELECT 'by_ads', 'ads', count(*) FROM by_ads
UNION ALL SELECT 'latest_technical_events', 'technical', count(*) FROM latest_technical_events
