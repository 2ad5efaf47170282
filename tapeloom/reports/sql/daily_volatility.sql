WITH steps AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, date ORDER BY "timestamp")) AS step FROM ($clean_ticks)
), days AS (
    SELECT symbol, date, count(*) AS ticks, sqrt(sum(step * step)) AS realized_vol, arg_max(price, "timestamp") AS close
    FROM steps
    GROUP BY ALL
), returns AS (
    SELECT * EXCLUDE (close), ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY date)) AS daily_return FROM days
)
SELECT *, stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING) AS vol_20 FROM returns
