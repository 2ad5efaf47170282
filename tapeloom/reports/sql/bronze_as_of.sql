SELECT * FROM bronze_ticks WHERE batch_id <= (SELECT max(last_version) FROM silver_progress)
