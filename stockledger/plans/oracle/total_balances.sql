WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade FROM movements)
SELECT i.id AS item_id,
       CAST(COALESCE(SUM(CASE WHEN m.destino_id IS NOT NULL AND m.destino_id <> 0 THEN m.quantidade ELSE 0 END)
              - SUM(CASE WHEN m.origem_id IS NOT NULL AND m.origem_id <> 0 THEN m.quantidade ELSE 0 END), 0) AS DECIMAL(28,3)) AS total
FROM stock_items i LEFT JOIN m ON m.item_id = i.id
GROUP BY i.id
