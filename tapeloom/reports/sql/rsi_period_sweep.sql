WITH moves AS (
    SELECT symbol, "timestamp", round(price * 10000)::HUGEINT AS units,
           coalesce(units - lag(units) OVER (PARTITION BY symbol ORDER BY "timestamp"), 0) AS move
    FROM ($clean_ticks)
), sums AS (
    SELECT *, sum(greatest(move, 0)) OVER w AS gains, sum(abs(move)) OVER w AS movement
    FROM (SELECT *, unnest([7, 14, 28]) AS period FROM moves)
    WINDOW w AS (PARTITION BY symbol, period ORDER BY "timestamp" ROWS period - 1 PRECEDING)
), signals AS (
    SELECT *, if(gains = movement, 50, ((20000 * gains + movement) // nullif(2 * movement, 0)) / 100)::DOUBLE AS rsi,
           CASE WHEN rsi > 70 THEN 'SELL' WHEN rsi < 30 THEN 'BUY' ELSE 'HOLD' END AS signal,
           signal <> lag(signal) OVER (PARTITION BY symbol, period ORDER BY "timestamp") AS changed
    FROM sums
)
SELECT symbol, period, count(*) FILTER (signal = 'BUY') AS buy_ticks, count(*) FILTER (signal = 'HOLD') AS hold_ticks,
       count(*) FILTER (signal = 'SELL') AS sell_ticks, count(*) FILTER (changed) AS signal_changes,
       arg_max(rsi, "timestamp") AS latest_rsi
FROM signals
GROUP BY symbol, period
