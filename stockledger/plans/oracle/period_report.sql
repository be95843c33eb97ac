WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade, tipo, created_at FROM movements),
o AS (SELECT *, ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS seen_pos FROM m),
items AS (SELECT item_id, COUNT(*) AS n, MIN(seen_pos) AS fs FROM o GROUP BY item_id),
lost AS (SELECT item_id, SUM(quantidade) AS q, MIN(seen_pos) AS fs FROM o WHERE tipo = 'Perda' GROUP BY item_id),
ends AS (SELECT origem_id AS location_id, seen_pos * 2 AS sp FROM o WHERE origem_id IS NOT NULL AND origem_id <> 0
         UNION ALL
         SELECT destino_id, seen_pos * 2 + 1 FROM o WHERE destino_id IS NOT NULL AND destino_id <> 0),
locs AS (SELECT location_id, COUNT(*) AS n, MIN(sp) AS fs FROM ends GROUP BY location_id),
t1 AS (SELECT item_id FROM items ORDER BY n DESC, fs LIMIT 1),
t2 AS (SELECT item_id FROM lost ORDER BY q DESC, fs LIMIT 1),
t3 AS (SELECT location_id FROM locs ORDER BY n DESC, fs LIMIT 1)
SELECT (SELECT COUNT(*) FROM m) AS movement_count,
       CAST(COALESCE((SELECT SUM(quantidade) FROM m WHERE tipo = 'Perda'), 0) AS DECIMAL(28,3)) AS total_lost,
       (SELECT item_id FROM t1) AS top_item_id,
       CASE WHEN (SELECT item_id FROM t1) IS NULL THEN '-'
            ELSE COALESCE((SELECT nome FROM stock_items WHERE id = (SELECT item_id FROM t1)), 'Desconhecido') END AS top_item_name,
       (SELECT item_id FROM t2) AS top_lost_item_id,
       CASE WHEN (SELECT item_id FROM t2) IS NULL THEN '-'
            ELSE COALESCE((SELECT nome FROM stock_items WHERE id = (SELECT item_id FROM t2)), 'Desconhecido') END AS top_lost_item_name,
       (SELECT location_id FROM t3) AS top_location_id,
       CASE WHEN (SELECT location_id FROM t3) IS NULL THEN '-'
            ELSE COALESCE((SELECT nome FROM locations WHERE id = (SELECT location_id FROM t3)), 'Desconhecido') END AS top_location_name
