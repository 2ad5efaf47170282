WITH numbered AS (
    SELECT *, epoch_us("timestamp"::TIMESTAMP) AS micros,
           row_number() OVER (PARTITION BY symbol ORDER BY "timestamp")
               - row_number() OVER (PARTITION BY symbol, price ORDER BY "timestamp") AS run
    FROM ($clean_ticks)
)
SELECT symbol, min("timestamp") AS start_timestamp, max("timestamp") AS end_timestamp, price, count(*) AS ticks,
       (max(micros) - min(micros)) / 1e6 AS seconds
FROM numbered
GROUP BY symbol, price, run
HAVING count(*) >= 15
