WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade, tipo, created_at FROM movements),
o AS (SELECT *, ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS seen_pos FROM m),
ends AS (SELECT origem_id AS location_id, seen_pos * 2 AS sp FROM o WHERE origem_id IS NOT NULL AND origem_id <> 0
         UNION ALL
         SELECT destino_id, seen_pos * 2 + 1 FROM o WHERE destino_id IS NOT NULL AND destino_id <> 0),
locs AS (SELECT location_id, COUNT(*) AS n, MIN(sp) AS fs FROM ends GROUP BY location_id),
totals AS (
  SELECT item_id,
         SUM(CASE WHEN destino_id IS NOT NULL AND destino_id <> 0 THEN quantidade ELSE 0 END)
       - SUM(CASE WHEN origem_id IS NOT NULL AND origem_id <> 0 THEN quantidade ELSE 0 END) AS total
  FROM m GROUP BY item_id
)
SELECT 1 AS seq, 'loss' AS kind, CAST(NULL AS BIGINT) AS subject_id, CAST(SUM(quantidade) AS DECIMAL(28,3)) AS value,
       CAST(NULL AS DECIMAL(18,3)) AS threshold
FROM m WHERE tipo = 'Perda' HAVING SUM(quantidade) > 0
UNION ALL
SELECT 2, 'low_stock', i.id, CAST(COALESCE(t.total, 0) AS DECIMAL(28,3)), i.quantidade_minima
FROM stock_items i LEFT JOIN totals t ON t.item_id = i.id
WHERE i.ativo AND i.quantidade_minima IS NOT NULL AND COALESCE(t.total, 0) < i.quantidade_minima
UNION ALL
SELECT * FROM (SELECT 3, 'busiest_location', location_id, CAST(n AS DECIMAL(28,3)), CAST(NULL AS DECIMAL(18,3))
               FROM locs ORDER BY n DESC, fs LIMIT 1)
