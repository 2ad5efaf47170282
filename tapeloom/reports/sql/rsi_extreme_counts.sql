SELECT count(*) AS symbols, count(*) FILTER (rsi > 70) AS overbought, count(*) FILTER (rsi < 30) AS oversold,
       count(*) FILTER (rsi BETWEEN 30 AND 70) AS neutral
FROM ($latest_silver)
