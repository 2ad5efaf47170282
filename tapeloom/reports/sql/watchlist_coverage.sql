WITH quoted AS (
    SELECT symbol, count(*) AS ticks, count(DISTINCT date) AS days, max(date) AS last_date,
           (max(max(date)) OVER () - max(date))::INTEGER AS days_behind
    FROM ($clean_ticks)
    GROUP BY symbol
)
SELECT symbol,
       CASE WHEN watchlist.symbol IS NULL THEN 'unlisted' WHEN ticks IS NULL THEN 'never_quoted'
            WHEN days_behind > 3 THEN 'quiet' ELSE 'current' END AS status,
       coalesce(ticks, 0) AS ticks, coalesce(days, 0) AS days, last_date, days_behind
FROM quoted FULL JOIN watchlist USING (symbol)
