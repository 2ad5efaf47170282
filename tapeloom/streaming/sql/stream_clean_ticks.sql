SELECT * EXCLUDE (partition_id, msg_offset, appended_at, value_bytes), partition_id, msg_offset
FROM ($decoded_messages)
WHERE symbol <> '' AND date IS NOT NULL AND isfinite(price) AND price > 0
QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY appended_at, partition_id, msg_offset) = 1
