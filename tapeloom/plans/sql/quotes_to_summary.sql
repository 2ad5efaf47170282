WITH raw AS (SELECT *, NULL::DATE AS date, 0 AS batch_id FROM ($polled_ticks)) SELECT * FROM ($summary_of_raw)
