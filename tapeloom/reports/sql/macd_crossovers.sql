SELECT symbol, "timestamp", if(macd_histogram > 0, 'bullish', 'bearish') AS direction, price, macd, macd_signal
FROM ($silver_build)
WHERE macd_histogram <> 0
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY "timestamp")
