WITH around AS (
    SELECT *, round(price * 10000) AS units, median(units) OVER w AS middle, count(*) OVER w AS neighbours
    FROM ($clean_ticks)
    WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
)
SELECT symbol, "timestamp", price, middle / 10000 AS median_price, price / median_price AS ratio
FROM around
WHERE neighbours >= 5 AND abs(units - middle) * 5 > middle
