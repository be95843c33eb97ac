SELECT i.id, COUNT(DISTINCT m.id) > 0 AS used, COUNT(DISTINCT m.id) AS movement_count
FROM stock_items i LEFT JOIN movements m ON m.item_id = i.id
GROUP BY i.id
