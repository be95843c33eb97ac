SELECT i.id, i.nome, i.category_id, c.nome AS category_name, COALESCE(c.nome, 'Geral') AS category_label,
       i.quantidade_minima, i.ativo
FROM stock_items i LEFT JOIN categories c ON c.id = i.category_id
