WITH texts AS (
    SELECT *, try(decode(value)) AS text FROM tick_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text ELSE '{}' END AS tick FROM texts
), fields AS (
    SELECT *,
           [CASE WHEN json_type(tick, path) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                      OR json_extract_string(tick, path) IN ('NaN', 'Infinity', '-Infinity')
                 THEN json_extract_string(tick, path)::DOUBLE END
            FOR path IN ['/price', '/prev_close', '/change', '/change_pct']] AS doubles,
           [CASE WHEN json_type(tick, path) IN ('BIGINT', 'UBIGINT')
                 THEN try_cast(json_extract_string(tick, path) AS BIGINT) END
            FOR path IN ['/volume', '/market_cap']] AS wholes,
           json_extract_string(tick, '/timestamp') AS "timestamp"
    FROM objects
)
SELECT partition_id, msg_offset, appended_at, octet_length(value) AS value_bytes,
       json_extract_string(tick, '/symbol') AS symbol,
       doubles[1] AS price, doubles[2] AS prev_close, doubles[3] AS change, doubles[4] AS change_pct,
       wholes[1] AS volume, wholes[2] AS market_cap,
       "timestamp", json_extract_string(tick, '/exchange') AS exchange, $tick_day AS date
FROM fields
