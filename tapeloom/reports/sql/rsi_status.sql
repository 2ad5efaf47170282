SELECT symbol, date, rsi, CASE WHEN rsi > 70 THEN 'Overbought' WHEN rsi < 30 THEN 'Oversold' ELSE 'Neutral' END AS rsi_status
FROM ($latest_silver)
