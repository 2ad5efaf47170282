WITH peaked AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY "timestamp") AS peak,
           (round(peak * 10000) - round(price * 10000)) / round(peak * 10000) AS depth
    FROM ($clean_ticks)
), troughs AS (
    SELECT * FROM peaked WHERE depth > 0 QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth DESC, "timestamp") = 1
)
SELECT symbol, coalesce(100 * depth, 0) AS drawdown_pct,
       (SELECT min(p."timestamp") FROM peaked p WHERE p.symbol = t.symbol AND p.price = t.peak) AS peak_timestamp,
       peak AS peak_price, "timestamp" AS trough_timestamp, price AS trough_price,
       (SELECT min(p."timestamp") FROM peaked p
        WHERE p.symbol = t.symbol AND p."timestamp" > t."timestamp" AND p.price >= t.peak) AS recovery_timestamp
FROM (SELECT DISTINCT symbol FROM peaked) LEFT JOIN troughs t USING (symbol)
