WITH closing AS (
    SELECT * FROM ($silver_build) QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY "timestamp" DESC) = 1
), moves AS (
    SELECT * REPLACE (coalesce(category, 'Unknown') AS category),
           price - lag(price) OVER (PARTITION BY symbol ORDER BY date) AS move
    FROM closing LEFT JOIN watchlist USING (symbol)
)
SELECT category, date, count(*) AS symbols, count(*) FILTER (move > 0) AS advancers,
       count(*) FILTER (move < 0) AS decliners, count(*) FILTER (move = 0) AS unchanged,
       (sum(advancers - decliners) OVER (PARTITION BY category ORDER BY date))::BIGINT AS ad_line,
       count(*) FILTER (rsi > 70) AS overbought, count(*) FILTER (rsi < 30) AS oversold,
       count(*) FILTER (macd > 0) AS positive_macd
FROM moves
GROUP BY category, date
