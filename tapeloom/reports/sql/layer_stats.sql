WITH clean AS (SELECT count(*) AS ticks, count(DISTINCT symbol) AS symbols FROM ($clean_ticks))
SELECT 'bronze' AS layer, count(*) AS row_count, count(DISTINCT [symbol]) AS symbol_count FROM bronze_ticks
UNION ALL SELECT unnest(['silver', 'stock_prices', 'technical_signals']), ticks, symbols FROM clean
UNION ALL SELECT 'stock_summary', symbols, symbols FROM clean
