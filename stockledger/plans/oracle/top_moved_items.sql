WITH m AS (SELECT DISTINCT id, item_id, created_at FROM movements),
o AS (SELECT *, ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS seen_pos FROM m),
g AS (SELECT item_id, COUNT(*) AS movement_count, MIN(seen_pos) AS first_seen FROM o GROUP BY item_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY movement_count DESC, first_seen) AS INTEGER) AS rank, g.item_id,
       COALESCE(i.nome, 'Desconhecido') AS nome, movement_count
FROM g LEFT JOIN stock_items i ON i.id = g.item_id
ORDER BY movement_count DESC, first_seen LIMIT 5
