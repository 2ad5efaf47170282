WITH series AS ($clean_ticks)
SELECT symbol, "timestamp", price, if(n > 1, move / 10000, NULL) AS price_change,
       greatest(move, 0) / 10000 AS gain, greatest(-move, 0) / 10000 AS loss,
       gains / 10000 / least(n, 14) AS avg_gain, (movement - gains) / 10000 / least(n, 14) AS avg_loss,
       rsi, middle / 10000 AS bb_middle, deviation / 10000 AS bb_std, signal
FROM ($indicator_rows)
