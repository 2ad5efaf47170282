WITH days AS (
    SELECT symbol, date, arg_max(price, "timestamp") AS close,
           arg_max(prev_close, "timestamp") FILTER (isfinite(prev_close) AND prev_close > 0) AS reported_close
    FROM ($clean_ticks)
    GROUP BY ALL
)
SELECT symbol, date, lag(date) OVER w AS previous_date, reported_close, lag(close) OVER w AS observed_close,
       reported_close / observed_close AS ratio
FROM days
WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY abs(reported_close::DECIMAL(30, 4) - observed_close::DECIMAL(30, 4)) * 10 > observed_close::DECIMAL(30, 4)
