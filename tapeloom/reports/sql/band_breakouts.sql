SELECT symbol, "timestamp",
       CASE WHEN price > bb_upper THEN 'above' WHEN price < bb_lower THEN 'below' ELSE 'inside' END AS side,
       price, if(side = 'above', bb_upper, bb_lower) AS band, bb_width, rsi,
       signal = if(side = 'above', 'SELL', 'BUY') AS confirmed
FROM ($silver_build)
QUALIFY side <> 'inside' AND side IS DISTINCT FROM lag(side) OVER (PARTITION BY symbol ORDER BY "timestamp")
