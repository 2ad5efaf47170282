WITH raw AS (SELECT * FROM bronze_ticks)
SELECT symbol, "timestamp", count(*) AS copies,
       count(DISTINCT (price, prev_close, change, change_pct, volume, market_cap, exchange)) AS variants,
       min(price) AS min_price, max(price) AS max_price, first(price ORDER BY batch_id, price) AS kept_price,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM ($usable_rows)
GROUP BY symbol, "timestamp"
HAVING count(*) > 1
