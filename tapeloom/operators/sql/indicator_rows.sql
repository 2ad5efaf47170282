-- The rows of `series` with their indicators, in whole ten-thousandths wherever they are rounded.
WITH moves AS (
    SELECT *, round(price * 10000)::HUGEINT AS units,
           coalesce(units - lag(units) OVER (PARTITION BY symbol ORDER BY "timestamp"), 0) AS move
    FROM series
), sums AS (
    SELECT *, row_number() OVER w AS n, least(n, 9) AS n9, least(n, 12) AS n12, least(n, 20) AS n20, least(n, 26) AS n26,
           sum(greatest(move, 0)) OVER (w ROWS 13 PRECEDING) AS gains,
           sum(abs(move)) OVER (w ROWS 13 PRECEDING) AS movement,
           sum(units) OVER (w ROWS 11 PRECEDING) AS sum12,
           sum(units) OVER (w ROWS 19 PRECEDING) AS sum20,
           sum(units) OVER (w ROWS 25 PRECEDING) AS sum26,
           sum(units * units) OVER (w ROWS 19 PRECEDING) AS squares
    FROM moves
    WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp")
), lines AS (
    SELECT *, sum12 * n26 - sum26 * n12 AS spread,
           sign(spread) * ((2 * abs(spread) + n12 * n26) // (2 * n12 * n26)) AS line,
           (2 * sum20 + n20) // (2 * n20) AS middle,
           sqrt((n20 * squares - sum20 * sum20)::DOUBLE / nullif(n20 * (n20 - 1), 0)) AS deviation,
           if(gains = movement, 50, ((20000 * gains + movement) // nullif(2 * movement, 0)) / 100)::DOUBLE AS rsi
    FROM sums
), smoothed AS (
    SELECT *, sum(line) OVER (PARTITION BY symbol ORDER BY "timestamp" ROWS 8 PRECEDING) AS sum9,
           sign(sum9) * ((2 * abs(sum9) + n9) // (2 * n9)) AS signal_line
    FROM lines
)
SELECT *, line / 10000 AS macd, signal_line / 10000 AS macd_signal, (line - signal_line) / 10000 AS macd_histogram,
       sum12 / (n12 * 10000) AS ema_12, sum26 / (n26 * 10000) AS ema_26,
       round(middle + 2 * deviation) / 10000 AS bb_upper, round(middle - 2 * deviation) / 10000 AS bb_lower,
       (round(middle + 2 * deviation) - round(middle - 2 * deviation)) / 10000 AS bb_width,
       CASE WHEN rsi > 70 THEN 'SELL' WHEN rsi < 30 THEN 'BUY' ELSE 'HOLD' END AS signal
FROM smoothed
