-- One row per eligible symbol and quoted date, with its log return or 0.
WITH returns AS (
    SELECT symbol, date, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY date)) AS move FROM ($daily_closes)
), eligible AS (
    SELECT symbol FROM returns GROUP BY symbol HAVING count(move) >= 20 AND max(abs(move)) > 0
), entries AS (
    SELECT symbol, unnest((SELECT list(DISTINCT date) FROM returns)) AS date FROM eligible
)
SELECT symbol, date, coalesce(move, 0) AS move FROM entries LEFT JOIN returns USING (symbol, date)
