SELECT count(*) AS symbols, count(*) FILTER (macd > 0) AS positive_macd, positive_macd / nullif(symbols, 0) AS share
FROM ($latest_silver)
