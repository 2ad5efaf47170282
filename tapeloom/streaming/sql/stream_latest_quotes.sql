SELECT * EXCLUDE (date, partition_id, msg_offset)
FROM ($stream_clean_ticks)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) = 1
