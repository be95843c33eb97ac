SELECT ROW_NUMBER() OVER (ORDER BY i.nome, i.id) AS position, i.id, i.nome, c.nome AS categoria
FROM stock_items i LEFT JOIN categories c ON c.id = i.category_id
WHERE i.ativo
ORDER BY i.nome, i.id
LIMIT 12
