SELECT symbol, "timestamp", o.rsi AS old_rsi, n.rsi AS new_rsi, o.macd AS old_macd, n.macd AS new_macd,
       o.signal AS old_signal, n.signal AS new_signal, o.signal <> n.signal AS signal_changed
FROM ($silver_at_mark) o JOIN ($silver_refresh) n USING (symbol, "timestamp")
WHERE o.rsi <> n.rsi OR o.macd <> n.macd
