WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade, created_at FROM movements),
ends AS (
  SELECT id, item_id, created_at, destino_id AS location_id FROM m WHERE destino_id IS NOT NULL AND destino_id <> 0
  UNION
  SELECT id, item_id, created_at, origem_id FROM m WHERE origem_id IS NOT NULL AND origem_id <> 0
),
d AS (
  SELECT e.id AS movement_id, e.item_id, e.location_id, e.created_at,
         CAST((CASE WHEN m.destino_id = e.location_id THEN m.quantidade ELSE 0 END)
            - (CASE WHEN m.origem_id = e.location_id THEN m.quantidade ELSE 0 END) AS DECIMAL(18,3)) AS delta
  FROM ends e JOIN m ON m.id = e.id
)
SELECT movement_id, item_id, location_id, delta,
       CAST(SUM(delta) OVER (PARTITION BY item_id, location_id ORDER BY created_at ASC NULLS FIRST, movement_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,3)) AS balance_after,
       delta < 0 AND SUM(delta) OVER (PARTITION BY item_id, location_id ORDER BY created_at ASC NULLS FIRST, movement_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) < 0 AS overdraft
FROM d
