WITH raw AS (SELECT * FROM bronze_ticks WHERE batch_id <= ($refreshed_mark))
SELECT *, ($refreshed_mark) AS last_version FROM ($silver_of_raw)
