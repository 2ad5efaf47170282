SELECT (row_number() OVER (ORDER BY symbol, "timestamp"))::INTEGER AS position,
       symbol, "timestamp", price, rsi, macd, signal
FROM ($silver_build)
QUALIFY position <= 10
