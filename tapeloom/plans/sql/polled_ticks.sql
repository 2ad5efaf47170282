-- printf rounds a double's exact binary value.
SELECT poll_id, symbol,
       printf('%.4f', last_price)::DOUBLE AS price,
       printf('%.4f', previous_close)::DOUBLE AS prev_close,
       printf('%.4f', last_price - previous_close)::DOUBLE AS change,
       printf('%.4f', (last_price - previous_close) / previous_close * 100)::DOUBLE AS change_pct,
       three_month_average_volume AS volume, market_cap,
       replace(strftime(make_timestamp(epoch_us(polled_at)), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS "timestamp",
       exchange
FROM quote_polls
WHERE last_price IS NOT NULL AND previous_close <> 0
