WITH filed AS (
    SELECT *, unnest(['category_signal', 'category', 'signal', 'total']) AS level
    FROM ($latest_silver) LEFT JOIN watchlist USING (symbol)
)
SELECT level, if(level LIKE 'category%', coalesce(category, 'Unknown'), 'All') AS category,
       if(level LIKE '%signal', signal, 'All') AS signal,
       count(*) AS symbols, count(*) FILTER (rsi > 70) AS overbought, count(*) FILTER (rsi < 30) AS oversold,
       count(*) FILTER (macd > 0) AS positive_macd, avg(rsi) AS mean_rsi
FROM filed
GROUP BY ALL
