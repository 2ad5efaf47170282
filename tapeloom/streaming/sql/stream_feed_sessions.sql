WITH waits AS (
    SELECT *, epoch_us("timestamp"::TIMESTAMP) AS micros,
           micros - lag(micros) OVER (PARTITION BY symbol ORDER BY "timestamp") AS wait
    FROM ($stream_clean_ticks)
), numbered AS (
    SELECT *, count(*) FILTER (wait > 300000000) OVER (PARTITION BY symbol ORDER BY "timestamp") AS pauses FROM waits
)
SELECT symbol, min("timestamp") AS start_timestamp, max("timestamp") AS end_timestamp, count(*) AS ticks,
       min(price) AS low, max(price) AS high
FROM numbered
GROUP BY symbol, pauses
