WITH timed AS (
    SELECT *, epoch_us("timestamp"::TIMESTAMP) AS micros, (micros - min(micros) OVER (PARTITION BY symbol)) / 86400e6 AS days
    FROM ($clean_ticks)
)
SELECT symbol, count(*) AS ticks,
       CASE WHEN max(days) > 0 THEN regr_slope(price, days) END AS slope_per_day,
       CASE WHEN max(days) > 0 THEN regr_intercept(price, days) END AS start_level,
       CASE WHEN max(days) > 0 AND min(price) < max(price) THEN regr_r2(price, days) END AS r_squared
FROM timed
GROUP BY symbol
