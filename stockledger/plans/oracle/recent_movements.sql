WITH m AS (SELECT DISTINCT id, item_id, quantidade, tipo, created_at FROM movements)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY m.created_at DESC NULLS FIRST, m.id DESC) AS INTEGER) AS rank,
       m.id AS movement_id, strftime(m.created_at, '%d/%m/%Y %H:%M') AS quando, UPPER(SUBSTRING(m.tipo, 1, 3)) AS kind3,
       COALESCE(i.nome, 'Desconhecido') AS item, m.quantidade
FROM m LEFT JOIN stock_items i ON i.id = m.item_id
ORDER BY m.created_at DESC NULLS FIRST, m.id DESC LIMIT 5
