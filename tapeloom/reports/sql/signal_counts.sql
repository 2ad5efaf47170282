SELECT signal, count(symbol) AS symbols, count(symbol) / nullif(sum(count(symbol)) OVER (), 0) AS share
FROM (VALUES ('BUY'), ('HOLD'), ('SELL')) signals(signal) LEFT JOIN ($latest_silver) USING (signal)
GROUP BY signal
