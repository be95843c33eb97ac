SELECT item_id, COUNT(DISTINCT id) AS movement_count FROM movements GROUP BY item_id
