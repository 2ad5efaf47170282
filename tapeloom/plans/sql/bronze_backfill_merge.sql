SELECT * EXCLUDE (partition_id, msg_offset), (SELECT coalesce(max(batch_id) + 1, 0) FROM bronze_ticks) AS batch_id
FROM ($stream_clean_ticks) replayed
ANTI JOIN ($clean_ticks) present USING (symbol, "timestamp")
