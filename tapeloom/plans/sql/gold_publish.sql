WITH raw AS (SELECT * FROM bronze_ticks) SELECT * FROM ($summary_of_raw)
