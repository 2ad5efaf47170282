WITH days AS (
    SELECT *, lag(date) OVER w AS previous_date, lag(close) OVER w AS previous_close,
           round(previous_close * 10000)::HUGEINT AS base, round(close * 10000)::HUGEINT - base AS move
    FROM ($daily_closes)
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT * EXCLUDE (base, move), sign(move) * ((2000000 * abs(move) + base) // (2 * base)) / 10000 AS change_pct FROM days
