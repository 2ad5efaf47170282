WITH judged AS (
    SELECT *, CASE WHEN symbol <> '' AND date IS NOT NULL AND isfinite(price) AND price > 0
                   THEN (epoch_us(appended_at) - epoch_us(try_cast("timestamp" AS TIMESTAMP))) / 1e6 END AS delay
    FROM ($decoded_messages)
)
SELECT date_trunc('hour', make_timestamp(epoch_us(appended_at))) AS hour, partition_id, count(*) AS messages,
       count(*) FILTER (delay IS NULL) AS rejected, count(*) FILTER (delay > 7200) AS late, max(delay) AS max_delay
FROM judged
GROUP BY ALL
