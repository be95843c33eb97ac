WITH cut AS (SELECT CAST(date_trunc('month', MAX(created_at)) AS TIMESTAMP) AS t FROM movements),
m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade FROM movements
      WHERE created_at < (SELECT t FROM cut)),
legs AS (
  SELECT item_id, destino_id AS location_id, quantidade AS d FROM m WHERE destino_id IS NOT NULL AND destino_id <> 0
  UNION ALL
  SELECT item_id, origem_id, -quantidade FROM m WHERE origem_id IS NOT NULL AND origem_id <> 0
)
SELECT item_id, location_id, CAST(SUM(d) AS DECIMAL(28,3)) AS balance FROM legs GROUP BY item_id, location_id
