WITH bands AS (
    SELECT symbol, date AS band_date, bb_upper, bb_lower
    FROM ($daily_indicators)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
), breaching AS (
    SELECT *, if(price > bb_upper, 'above', 'below') AS side, if(price > bb_upper, bb_upper, bb_lower) AS band
    FROM ($stream_clean_ticks) JOIN bands USING (symbol)
    WHERE date > band_date AND (price > bb_upper OR price < bb_lower)
)
SELECT symbol, date, side, min("timestamp") AS "timestamp", arg_min(price, "timestamp") AS price, band, band_date,
       count(*) AS breaches
FROM breaching
GROUP BY symbol, date, side, band, band_date
