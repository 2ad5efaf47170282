-- Builds every run's silver in full, by treating each pair of run and symbol as a symbol of its own.
WITH commits AS (
    SELECT *, make_timestamp(epoch_us(committed_at)) AS moment FROM bronze_commits
), starts AS (
    SELECT unnest(generate_series(min(moment)::DATE + INTERVAL 17 HOUR, max(moment), INTERVAL 1 DAY)) AS start FROM commits
), runs AS (
    SELECT start::DATE AS run_date, (SELECT max(version) FROM commits WHERE checkpointed AND moment <= start) AS version
    FROM starts
    WHERE isodow(start) <= 5
), raw AS (
    SELECT bronze_ticks.* REPLACE ({'run_date': run_date, 'version': version, 'name': symbol}::JSON::VARCHAR AS symbol)
    FROM bronze_ticks JOIN runs ON batch_id <= version
    WHERE symbol <> ''
)
SELECT (s.symbol ->> 'run_date')::DATE AS run_date, (s.symbol ->> 'version')::BIGINT AS version,
       s.symbol ->> 'name' AS symbol, "timestamp", price, rsi, macd, signal
FROM ($silver_of_raw) s
QUALIFY row_number() OVER (PARTITION BY s.symbol ORDER BY "timestamp" DESC) = 1
