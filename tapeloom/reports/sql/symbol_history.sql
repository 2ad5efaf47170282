SELECT symbol, "timestamp", date, price, rsi, macd, macd_signal, macd_histogram, signal
FROM ($silver_build) s
WHERE EXISTS (
    SELECT 1 FROM symbol_lookups l
    WHERE page = 'detail' AND l.symbol = s.symbol AND date BETWEEN coalesce(from_date, date) AND coalesce(until_date, date))
