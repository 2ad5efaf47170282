WITH series AS ($stream_clean_ticks) SELECT * FROM ($daily_bars)
