WITH m AS (SELECT DISTINCT id, tipo FROM movements),
k AS (SELECT tipo, COUNT(*) AS movement_count FROM m GROUP BY tipo)
SELECT tipo, movement_count,
       CAST(ROUND(CAST(movement_count AS DECIMAL(38,6)) * 100 / (SELECT COUNT(*) FROM m), 1) AS DOUBLE) AS pct
FROM k
