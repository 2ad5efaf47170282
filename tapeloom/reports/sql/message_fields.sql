WITH objects AS (
    SELECT *, try(decode(value)) AS text,
           ['symbol', 'price', 'prev_close', 'change', 'change_pct', 'volume', 'market_cap', 'timestamp', 'exchange'] AS names,
           [symbol IS NOT NULL, price IS NOT NULL, prev_close IS NOT NULL, change IS NOT NULL, change_pct IS NOT NULL,
            volume IS NOT NULL, market_cap IS NOT NULL, "timestamp" IS NOT NULL, exchange IS NOT NULL] AS decoded
    FROM tick_messages JOIN ($decoded_messages) USING (partition_id, msg_offset, appended_at)
), valid AS (
    SELECT * REPLACE (CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS text) FROM objects
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(text) || names)) AS field FROM valid WHERE text IS NOT NULL
), judged AS (
    SELECT *, list_contains(json_keys(text), field) AS named, json_extract_string(text, '/' || field) IS NOT NULL AS filled
    FROM fields
)
SELECT make_timestamp(epoch_us(appended_at))::DATE AS date, field, list_contains(names, field) AS declared,
       count(*) FILTER (named) AS sent, count(*) FILTER (NOT named) AS missing,
       count(*) FILTER (named AND NOT filled) AS nulls,
       count(*) FILTER (filled AND decoded[list_position(names, field)] IS NOT TRUE) AS lost
FROM judged
GROUP BY ALL
