WITH requests AS (
    SELECT *, epoch_us(asked_at) AS asked FROM symbol_lookups WHERE page = 'tooltip'
), quotes AS (
    SELECT *, epoch_us("timestamp"::TIMESTAMP) AS quoted FROM ($silver_build)
)
SELECT lookup_id, requests.symbol, asked_at, "timestamp", price, rsi, signal, (asked - quoted) / 1e6 AS age_seconds
FROM requests LEFT JOIN quotes ON requests.symbol = quotes.symbol AND quoted <= asked
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY "timestamp" DESC) = 1
