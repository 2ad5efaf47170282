SELECT coalesce(category, 'Unknown') AS category, count(*) FILTER (signal = 'BUY') AS buy_count,
       count(*) FILTER (signal = 'HOLD') AS hold_count, count(*) FILTER (signal = 'SELL') AS sell_count,
       count(*) AS symbols
FROM ($latest_silver) LEFT JOIN watchlist USING (symbol)
GROUP BY ALL
