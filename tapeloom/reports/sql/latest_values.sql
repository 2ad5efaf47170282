SELECT symbol, "timestamp", price AS latest_price, rsi AS latest_rsi, macd AS latest_macd, signal AS latest_signal
FROM ($latest_silver)
