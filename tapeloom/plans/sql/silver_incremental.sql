SELECT updated.* EXCLUDE (last_version), started.symbol IS NULL AS is_new
FROM ($silver_refresh) updated
LEFT JOIN ($silver_at_mark) started ON updated.symbol = started.symbol AND updated."timestamp" = started."timestamp"
