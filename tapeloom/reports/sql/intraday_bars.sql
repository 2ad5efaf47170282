SELECT symbol, bar_minutes, time_bucket(to_minutes(bar_minutes), "timestamp"::TIMESTAMP) AS bar_start,
       arg_min(price, "timestamp") AS open, max(price) AS high, min(price) AS low,
       arg_max(price, "timestamp") AS close, count(*) AS ticks
FROM (SELECT *, unnest([1, 5, 60]) AS bar_minutes FROM ($clean_ticks))
GROUP BY ALL
