-- Compares every pair, which only small data allows.
WITH moves AS ($return_entries)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, corr(a.move, b.move) AS correlation
FROM moves a JOIN moves b ON a.date = b.date AND a.symbol < b.symbol
GROUP BY ALL
HAVING correlation >= 0.8
