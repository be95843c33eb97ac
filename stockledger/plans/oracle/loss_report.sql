WITH m AS (SELECT DISTINCT id, item_id, quantidade, created_at FROM movements WHERE tipo = 'Perda'),
o AS (SELECT *, ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS seen_pos FROM m),
g AS (SELECT item_id, CAST(SUM(quantidade) AS DECIMAL(28,3)) AS quantity_lost, COUNT(*) AS occurrences,
             MIN(seen_pos) AS first_seen
      FROM o GROUP BY item_id)
SELECT ROW_NUMBER() OVER (ORDER BY quantity_lost DESC, first_seen) AS rank, g.item_id,
       COALESCE(i.nome, 'Desconhecido') AS nome, quantity_lost, occurrences
FROM g LEFT JOIN stock_items i ON i.id = g.item_id
