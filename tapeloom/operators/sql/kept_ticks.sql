-- One usable row of `raw` per symbol and timestamp.
SELECT * FROM ($usable_rows)
QUALIFY row_number() OVER (
    PARTITION BY symbol, "timestamp"
    ORDER BY batch_id, price, prev_close, change, change_pct, volume, market_cap, exchange) = 1
