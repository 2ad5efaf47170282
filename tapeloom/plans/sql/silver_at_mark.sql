WITH raw AS (SELECT * FROM bronze_ticks WHERE batch_id <= ($saved_mark)) SELECT * FROM ($silver_of_raw)
