WITH series AS ($clean_ticks) SELECT * FROM ($daily_bars)
