WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade FROM movements),
store AS (
  SELECT item_id, SUM(CASE WHEN destino_id = 1 THEN quantidade ELSE 0 END) - SUM(CASE WHEN origem_id = 1 THEN quantidade ELSE 0 END) AS b
  FROM m GROUP BY item_id
)
SELECT ROW_NUMBER() OVER (ORDER BY i.nome, i.id) AS position, i.id, i.nome, COALESCE(c.nome, 'Geral'), COALESCE(s.b, 0), i.quantidade_minima,
       CASE WHEN COALESCE(s.b, 0) <= i.quantidade_minima THEN 'REPOR' WHEN i.quantidade_minima IS NOT NULL THEN 'OK' END, COUNT(*) OVER ()
FROM stock_items i LEFT JOIN categories c ON c.id = i.category_id LEFT JOIN store s ON s.item_id = i.id
WHERE i.ativo ORDER BY position LIMIT 12
