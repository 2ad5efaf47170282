WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, "timestamp"::TIMESTAMP) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ($stream_clean_ticks)
)
SELECT coalesce(category, 'Unknown') AS category, window_start, count(*) AS ticks, count(DISTINCT symbol) AS symbols,
       count(*) FILTER (change > 0 AND NOT isnan(change)) AS rising, count(*) FILTER (change < 0) AS falling
FROM windowed LEFT JOIN watchlist USING (symbol)
GROUP BY ALL
