SELECT symbol, date, price, prev_close, change, change_pct, volume,
       rsi, macd, macd_signal, bb_upper, bb_lower, bb_width, signal
FROM ($silver_of_raw)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, "timestamp" DESC) = 1
