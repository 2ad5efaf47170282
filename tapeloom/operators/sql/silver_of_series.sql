SELECT symbol, price, prev_close, change, change_pct, volume, "timestamp", date,
       rsi, macd, macd_signal, macd_histogram, ema_12, ema_26, bb_upper, bb_lower, bb_width, signal
FROM ($indicator_rows)
