SELECT request_id, 'item_id' AS column_name, item_id AS value, CASE WHEN i.id IS NULL THEN 'unknown' ELSE 'inactive' END AS problem
FROM movement_requests r LEFT JOIN stock_items i ON i.id = r.item_id WHERE r.item_id IS NOT NULL AND i.ativo IS NOT TRUE
UNION ALL
SELECT request_id, 'origem_id', origem_id, CASE WHEN l.id IS NULL THEN 'unknown' ELSE 'inactive' END
FROM movement_requests r LEFT JOIN locations l ON l.id = r.origem_id WHERE r.origem_id IS NOT NULL AND l.ativo IS NOT TRUE
UNION ALL
SELECT request_id, 'destino_id', destino_id, CASE WHEN l.id IS NULL THEN 'unknown' ELSE 'inactive' END
FROM movement_requests r LEFT JOIN locations l ON l.id = r.destino_id WHERE r.destino_id IS NOT NULL AND l.ativo IS NOT TRUE
