-- One bar per symbol and date of `series`.
SELECT symbol, date, arg_min(price, "timestamp") AS open, max(price) AS high, min(price) AS low,
       arg_max(price, "timestamp") AS close,
       arg_max(volume, "timestamp") FILTER (volume IS NOT NULL) AS volume, count(*) AS ticks
FROM series
GROUP BY ALL
