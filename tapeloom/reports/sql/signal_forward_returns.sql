WITH quotes AS (
    SELECT *, "timestamp"::TIMESTAMP AS moment FROM ($silver_build)
), exits AS (
    SELECT symbol, moment, arg_min(price, "timestamp") AS exit_price FROM quotes GROUP BY ALL
), entries AS (
    SELECT *, unnest([1, 24, 168]) AS horizon_hours FROM quotes LEFT JOIN watchlist USING (symbol)
)
SELECT coalesce(category, 'Unknown') AS category, signal, horizon_hours, count(*) AS ticks, count(exit_price) AS matched,
       count(*) FILTER (exit_price > price) AS rises, count(*) FILTER (exit_price < price) AS falls,
       avg(100 * (exit_price - price) / price) AS mean_return_pct
FROM entries
ASOF LEFT JOIN exits ON entries.symbol = exits.symbol AND entries.moment + to_hours(horizon_hours) <= exits.moment
GROUP BY ALL
