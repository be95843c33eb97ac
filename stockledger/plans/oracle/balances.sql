WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade FROM movements),
ends AS (
  SELECT item_id, destino_id AS location_id FROM m WHERE destino_id IS NOT NULL AND destino_id <> 0
  UNION
  SELECT item_id, origem_id FROM m WHERE origem_id IS NOT NULL AND origem_id <> 0
)
SELECT e.item_id, e.location_id,
       CAST(SUM(CASE WHEN m.destino_id = e.location_id THEN m.quantidade ELSE 0 END)
          - SUM(CASE WHEN m.origem_id = e.location_id THEN m.quantidade ELSE 0 END) AS DECIMAL(28,3)) AS balance
FROM ends e JOIN m ON m.item_id = e.item_id AND (m.destino_id = e.location_id OR m.origem_id = e.location_id)
GROUP BY e.item_id, e.location_id
