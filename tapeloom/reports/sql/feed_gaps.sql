SELECT symbol, lag("timestamp") OVER w AS from_timestamp, "timestamp" AS until_timestamp,
       (epoch_us("timestamp"::TIMESTAMP) - epoch_us(from_timestamp::TIMESTAMP)) / 1e6 AS gap_seconds,
       date = lag(date) OVER w AS same_day,
       100 * (price - lag(price) OVER w) / lag(price) OVER w AS jump_pct
FROM ($clean_ticks)
WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp")
QUALIFY gap_seconds > 3600
