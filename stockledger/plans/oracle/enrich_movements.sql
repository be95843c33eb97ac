WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade, tipo, created_at FROM movements)
SELECT m.id, m.item_id,
       CASE WHEN m.item_id IS NULL OR m.item_id = 0 THEN '-' ELSE COALESCE(i.nome, 'Desconhecido') END AS item_name,
       m.origem_id,
       CASE WHEN m.origem_id IS NULL OR m.origem_id = 0 THEN '-' ELSE COALESCE(o.nome, 'Desconhecido') END AS origem_name,
       m.destino_id,
       CASE WHEN m.destino_id IS NULL OR m.destino_id = 0 THEN '-' ELSE COALESCE(d.nome, 'Desconhecido') END AS destino_name,
       m.quantidade, m.tipo, m.created_at
FROM m LEFT JOIN stock_items i ON i.id = m.item_id
       LEFT JOIN locations o ON o.id = m.origem_id
       LEFT JOIN locations d ON d.id = m.destino_id
