WITH closes AS ($daily_closes), main_index AS (
    SELECT symbol FROM ($clean_ticks) WHERE symbol LIKE '^%' GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1
), returns AS (
    SELECT s.symbol, i.symbol AS benchmark,
           ln(s.close / lag(s.close) OVER w) AS own, ln(i.close / lag(i.close) OVER w) AS market
    FROM closes s JOIN closes i ON s.date = i.date AND s.symbol <> i.symbol
    WHERE i.symbol IN (SELECT symbol FROM main_index)
    WINDOW w AS (PARTITION BY s.symbol ORDER BY s.date)
)
SELECT symbol, benchmark, count(own) AS pairs, covar_samp(own, market) / nullif(var_samp(market), 0) AS beta,
       CASE WHEN min(own) < max(own) AND min(market) < max(market) THEN corr(own, market) END AS correlation
FROM returns
GROUP BY symbol, benchmark
HAVING pairs >= 20
