SELECT * FROM ($silver_build) QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) = 1
