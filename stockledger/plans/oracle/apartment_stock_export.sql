WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade FROM movements),
legs AS (
  SELECT item_id, destino_id AS location_id, quantidade AS d FROM m WHERE destino_id IS NOT NULL AND destino_id <> 0
  UNION ALL
  SELECT item_id, origem_id, -quantidade FROM m WHERE origem_id IS NOT NULL AND origem_id <> 0
),
b AS (SELECT item_id, location_id, SUM(d) AS q FROM legs GROUP BY 1, 2 HAVING SUM(d) > 0),
s AS (
  SELECT b.location_id, b.item_id, i.nome AS item, COALESCE(c.nome, 'Geral') AS categoria, CAST(b.q AS DECIMAL(28,3)) AS quantidade
  FROM b JOIN stock_items i ON i.id = b.item_id AND i.ativo LEFT JOIN categories c ON c.id = i.category_id
  WHERE b.location_id IN (SELECT id FROM locations)
)
SELECT location_id, ROW_NUMBER() OVER (PARTITION BY location_id ORDER BY item, item_id) AS position, item_id, item, categoria,
       quantidade
FROM s
UNION ALL
SELECT l.id, 1, NULL, 'Nenhum item encontrado', '-', CAST(0 AS DECIMAL(28,3))
FROM locations l WHERE l.id NOT IN (SELECT location_id FROM s)
