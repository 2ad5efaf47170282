WITH batches AS (
    SELECT batch_id AS version, count(*) AS added,
           min("timestamp") FILTER ($tick_day IS NOT NULL) AS first_timestamp,
           max("timestamp") FILTER ($tick_day IS NOT NULL) AS last_timestamp
    FROM bronze_ticks
    GROUP BY batch_id
)
SELECT version, committed_at, operation, row_number() OVER (ORDER BY version DESC) AS recency,
       coalesce(added, 0) AS rows_added,
       (SELECT coalesce(sum(b.added), 0) FROM batches b WHERE b.version <= c.version)::BIGINT AS total_rows,
       first_timestamp, last_timestamp
FROM bronze_commits c LEFT JOIN batches USING (version)
