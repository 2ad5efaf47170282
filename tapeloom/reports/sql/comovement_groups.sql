WITH RECURSIVE pairs AS MATERIALIZED ($correlated_pairs), edges AS (
    SELECT symbol_a AS symbol, symbol_b AS peer FROM pairs UNION ALL SELECT symbol_b, symbol_a FROM pairs
), reached(symbol, member) AS (
    SELECT DISTINCT symbol, symbol FROM ($return_entries)
    UNION
    SELECT reached.symbol, peer FROM reached JOIN edges ON member = edges.symbol
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM edges WHERE edges.symbol = reached.symbol) AS links
FROM reached
GROUP BY symbol
