WITH orders AS (
    SELECT * FROM ($silver_build)
    WHERE signal <> 'HOLD'
    QUALIFY signal <> lag(signal, 1, 'SELL') OVER (PARTITION BY symbol ORDER BY "timestamp")
)
SELECT symbol, (row_number() OVER w + 1) // 2 AS trade, "timestamp" AS entry_timestamp, price AS entry_price,
       lead("timestamp") OVER w AS exit_timestamp, lead(price) OVER w AS exit_price,
       100 * (exit_price - price) / price AS return_pct
FROM orders
WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp")
QUALIFY signal = 'BUY'
