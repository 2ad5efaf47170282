SELECT partition_id, msg_offset, appended_at, symbol,
       CASE WHEN coalesce(symbol, "timestamp", exchange) IS NULL
                 AND coalesce(price, prev_close, change, change_pct, volume, market_cap) IS NULL THEN 'undecodable'
            WHEN coalesce(symbol, '') = '' THEN 'no_symbol'
            WHEN date IS NULL THEN 'bad_timestamp'
            WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'bad_price' END AS reason,
       value_bytes
FROM ($decoded_messages)
WHERE reason IS NOT NULL
