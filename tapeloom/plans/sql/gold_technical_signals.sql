SELECT symbol, date, rsi, macd, macd_signal, macd_histogram, ema_12, ema_26, bb_upper, bb_lower, bb_width, signal
FROM ($silver_build)
