WITH closes AS ($daily_closes), calendar AS (
    SELECT symbol, unnest(generate_series(min(date), (SELECT max(date) FROM closes), INTERVAL 1 DAY))::DATE AS date
    FROM closes
    GROUP BY symbol
)
SELECT calendar.*, close, closes.date AS observed_date, (calendar.date - closes.date)::INTEGER AS days_stale
FROM calendar ASOF JOIN closes ON calendar.symbol = closes.symbol AND calendar.date >= closes.date
