SELECT symbol, last_version, count(*) AS silver_rows, count(*) AS price_rows, count(*) AS signal_rows,
       max(date) AS date, arg_max(price, "timestamp") AS price, arg_max(rsi, "timestamp") AS rsi,
       arg_max(signal, "timestamp") AS signal
FROM ($silver_refresh)
GROUP BY symbol, last_version
