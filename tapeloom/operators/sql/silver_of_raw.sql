WITH series AS ($kept_ticks) SELECT * FROM ($silver_of_series)
