WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade, created_at FROM movements),
legs AS (
  SELECT item_id, destino_id AS location_id, quantidade AS d, created_at FROM m WHERE destino_id IS NOT NULL AND destino_id <> 0
  UNION ALL
  SELECT item_id, origem_id, -quantidade, created_at FROM m WHERE origem_id IS NOT NULL AND origem_id <> 0
),
p AS (SELECT item_id, location_id, SUM(d) AS b, MAX(created_at) AS last_moved_at FROM legs GROUP BY 1, 2 HAVING SUM(d) > 0),
aged AS (
  SELECT p.*, datediff('day', CAST(last_moved_at AS DATE), CAST((SELECT MAX(created_at) FROM movements) AS DATE)) AS days_idle
  FROM p WHERE location_id IN (SELECT id FROM locations WHERE tipo = 'APARTAMENTO')
)
SELECT location_id, item_id, CAST(b AS DECIMAL(28,3)) AS balance, last_moved_at, days_idle
FROM aged WHERE days_idle IS NULL OR days_idle >= 180
