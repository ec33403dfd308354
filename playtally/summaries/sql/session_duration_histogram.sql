-- uses: session_lengths
SELECT
    floor(centiseconds / 6000)::BIGINT AS minute_from,
    minute_from + 1 AS minute_to,
    count(*) AS session_count,
    count(*) / sum(count(*)) OVER () AS share
FROM session_lengths
WHERE millis > 15000
GROUP BY minute_from
