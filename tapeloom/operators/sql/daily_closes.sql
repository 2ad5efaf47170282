SELECT symbol, date, arg_max(price, "timestamp") AS close FROM ($clean_ticks) GROUP BY ALL
