WITH totals AS (
    SELECT symbol, coalesce(category, 'Unknown') AS category, sum(volume)::DECIMAL(38, 0) AS total_volume
    FROM ($clean_ticks) LEFT JOIN watchlist USING (symbol)
    GROUP BY ALL
)
SELECT *, sum(total_volume) OVER (PARTITION BY category) AS category_volume,
       total_volume::DOUBLE / nullif(category_volume, 0)::DOUBLE AS share
FROM totals
