WITH sided AS (
    SELECT * REPLACE (coalesce(category, 'Unknown') AS category), if(change_pct > 0, 'gainer', 'loser') AS side
    FROM ($daily_change) LEFT JOIN watchlist USING (symbol)
    WHERE change_pct <> 0
)
SELECT date, category, side,
       (row_number() OVER (PARTITION BY date, category, side ORDER BY abs(change_pct) DESC, symbol))::INTEGER AS position,
       symbol, close, change_pct
FROM sided
QUALIFY position <= 5
