-- uses: a = summaries_at_first, b = summaries_with_newest_shard, c = summaries_with_late_events, d = summaries_after_withdrawal
WITH editions AS MATERIALIZED (
    SELECT 1 AS run_no, * FROM a UNION ALL SELECT 2, * FROM b UNION ALL SELECT 3, * FROM c UNION ALL SELECT 4, * FROM d
), compared AS (
    SELECT run_no, table_name, sum(now) AS now, sum(earlier) AS earlier, sum(now * ads) AS ads
    FROM (
        SELECT *, 1 AS now, 0 AS earlier FROM editions
        UNION ALL SELECT * REPLACE (run_no + 1 AS run_no), 0, 1 FROM editions WHERE run_no < 4
    )
    GROUP BY run_no, table_name, whole_row
)
SELECT
    run_no,
    table_name,
    sum(now)::BIGINT AS row_count,
    sum(ads)::BIGINT AS ads_watched,
    sum(greatest(earlier - now, 0))::BIGINT AS rows_removed,
    sum(greatest(now - earlier, 0))::BIGINT AS rows_added
FROM compared
GROUP BY run_no, table_name
