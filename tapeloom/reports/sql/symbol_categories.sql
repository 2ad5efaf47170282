SELECT symbol,
       CASE WHEN symbol LIKE '^%' THEN 'Indices' WHEN symbol LIKE '%-USD' THEN 'Crypto'
            WHEN symbol LIKE '%.NS' THEN 'Indian Stocks' ELSE 'US Stocks' END AS ticker_category,
       coalesce(category, 'Unknown') AS category, ticker_category = coalesce(category, 'Unknown') AS agrees
FROM (SELECT DISTINCT symbol FROM ($clean_ticks)) LEFT JOIN watchlist USING (symbol)
