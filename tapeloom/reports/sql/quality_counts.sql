WITH raw AS (SELECT * FROM bronze_ticks), counts AS (
    SELECT count(*) AS total,
           count(*) - count(symbol) AS null_symbol, count(*) - count(price) AS null_price,
           count(*) - count(prev_close) AS null_prev_close, count(*) - count(change) AS null_change,
           count(*) - count(change_pct) AS null_change_pct, count(*) - count(volume) AS null_volume,
           count(*) - count(market_cap) AS null_market_cap, count(*) - count("timestamp") AS null_timestamp,
           count(*) - count(exchange) AS null_exchange, count(*) - count(date) AS null_date,
           count(*) FILTER (isnan(price)) AS nan_price, count(*) FILTER (isnan(prev_close)) AS nan_prev_close,
           count(*) FILTER (isnan(change)) AS nan_change, count(*) FILTER (isnan(change_pct)) AS nan_change_pct,
           count(*) FILTER (coalesce(symbol, "timestamp", exchange) IS NULL
               AND coalesce(price, prev_close, change, change_pct, volume, market_cap) IS NULL) AS malformed,
           count(*) FILTER (symbol = '') AS empty_symbol,
           count("timestamp") - count($tick_day) AS unreadable_timestamp,
           count(*) FILTER (price <= 0) AS nonpositive_price,
           count(*) FILTER (isinf(price)) AS infinite_price,
           total - (SELECT count(*) FROM ($usable_rows)) AS unusable,
           (SELECT count(*) FROM ($kept_ticks)) AS clean
    FROM raw
)
SELECT check_name, row_count, row_count / nullif((SELECT total FROM counts), 0) AS share
FROM (UNPIVOT (SELECT *, total - unusable - clean AS repeated FROM counts) ON COLUMNS(*) INTO NAME check_name VALUE row_count)
