WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade, tipo, created_at FROM movements)
SELECT ROW_NUMBER() OVER (ORDER BY m.created_at DESC NULLS FIRST, m.id DESC) AS position, m.id AS movement_id,
       COALESCE(strftime(m.created_at, '%d/%m/%y'), '') AS data, m.tipo,
       substring(CASE WHEN m.item_id IS NULL OR m.item_id = 0 THEN '-' ELSE COALESCE(i.nome, 'Desconhecido') END, 1, 20) AS item,
       m.quantidade,
       (CASE WHEN m.origem_id IS NULL OR m.origem_id = 0 THEN '-' ELSE COALESCE(o.nome, 'Desconhecido') END) || ' > ' ||
       (CASE WHEN m.destino_id IS NULL OR m.destino_id = 0 THEN '-' ELSE COALESCE(d.nome, 'Desconhecido') END) AS rota
FROM m LEFT JOIN stock_items i ON i.id = m.item_id LEFT JOIN locations o ON o.id = m.origem_id
       LEFT JOIN locations d ON d.id = m.destino_id
