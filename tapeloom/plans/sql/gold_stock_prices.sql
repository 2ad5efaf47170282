SELECT symbol, date, price, prev_close, change, change_pct, volume, "timestamp" FROM ($clean_ticks)
