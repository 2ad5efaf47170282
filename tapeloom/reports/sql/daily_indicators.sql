WITH series AS (SELECT *, close AS price, date AS "timestamp" FROM ($daily_closes))
SELECT symbol, date, close, rsi, macd, macd_signal, macd_histogram, ema_12, ema_26, bb_upper, bb_lower, bb_width, signal
FROM ($indicator_rows)
