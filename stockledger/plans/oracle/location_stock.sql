WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade FROM movements),
legs AS (
  SELECT item_id, destino_id AS location_id, quantidade AS d FROM m WHERE destino_id IS NOT NULL AND destino_id <> 0
  UNION ALL
  SELECT item_id, origem_id, -quantidade FROM m WHERE origem_id IS NOT NULL AND origem_id <> 0
),
b AS (SELECT item_id, location_id, CAST(SUM(d) AS DECIMAL(28,3)) AS balance FROM legs GROUP BY 1, 2 HAVING SUM(d) > 0),
r AS (SELECT b.location_id, b.item_id, i.nome, c.nome AS categoria, b.balance
      FROM b JOIN stock_items i ON i.id = b.item_id AND i.ativo LEFT JOIN categories c ON c.id = i.category_id)
SELECT location_id,
       ROW_NUMBER() OVER (PARTITION BY location_id ORDER BY categoria ASC NULLS LAST, nome, item_id) AS position,
       item_id, nome, categoria, balance
FROM r
