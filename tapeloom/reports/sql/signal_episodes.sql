WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp")
                  - row_number() OVER (PARTITION BY symbol, signal ORDER BY "timestamp") AS run
    FROM ($silver_build)
)
SELECT symbol, row_number() OVER w AS episode, signal,
       min("timestamp") AS start_timestamp, max("timestamp") AS end_timestamp,
       arg_min(price, "timestamp") AS start_price, arg_max(price, "timestamp") AS end_price,
       count(*) AS ticks, lead(signal) OVER w AS next_signal
FROM numbered
GROUP BY symbol, signal, run
WINDOW w AS (PARTITION BY symbol ORDER BY min("timestamp"))
