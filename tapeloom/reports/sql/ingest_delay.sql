WITH delays AS (
    SELECT date, (epoch_us(committed_at) - epoch_us("timestamp"::TIMESTAMP)) / 1e6 AS delay
    FROM ($clean_ticks) LEFT JOIN bronze_commits ON version = batch_id
)
SELECT date, count(*) AS ticks, count(*) - count(delay) AS unlisted,
       count(*) FILTER (delay > 7200) AS late, count(*) FILTER (delay < 0) AS ahead,
       list(delay ORDER BY delay)[(count(delay) * 50 + 99) // 100] AS median_delay,
       list(delay ORDER BY delay)[(count(delay) * 99 + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM delays
GROUP BY date
