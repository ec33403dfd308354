-- uses: by_sessions, by_users, by_questions, by_ads, by_date, technical_events, most_active_users, kpi_summary
SELECT 'by_sessions' AS table_name, own::VARCHAR AS whole_row, ads_watched_count AS ads FROM by_sessions AS own
UNION ALL SELECT 'by_users', own::VARCHAR, total_ads_watched FROM by_users AS own
UNION ALL SELECT 'by_questions', own::VARCHAR, ads_watched FROM by_questions AS own
UNION ALL SELECT 'by_ads', own::VARCHAR, (event_name = 'Ad Rewarded')::BIGINT FROM by_ads AS own
UNION ALL SELECT 'by_date', own::VARCHAR, ads_watched FROM by_date AS own
UNION ALL SELECT 'technical_events', own::VARCHAR, NULL FROM technical_events AS own
UNION ALL SELECT 'most_active_users', own::VARCHAR, NULL FROM most_active_users AS own
UNION ALL SELECT 'kpi_summary', own::VARCHAR, total_ads_viewed FROM kpi_summary AS own
