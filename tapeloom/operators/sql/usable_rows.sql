-- The usable rows of `raw`.
SELECT * REPLACE ($tick_day AS date)
FROM raw
WHERE symbol <> '' AND isfinite(price) AND price > 0 AND $tick_day IS NOT NULL
