SELECT coalesce(max(last_version), -1) FROM silver_progress
