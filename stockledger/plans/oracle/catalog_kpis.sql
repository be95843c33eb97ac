WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade FROM movements),
s AS (SELECT item_id, SUM(CASE WHEN destino_id = 1 THEN quantidade ELSE 0 END)
                     - SUM(CASE WHEN origem_id = 1 THEN quantidade ELSE 0 END) AS b
      FROM m GROUP BY item_id)
SELECT (SELECT COUNT(*) FROM stock_items) AS items_total,
       (SELECT COUNT(*) FROM stock_items WHERE ativo) AS items_active,
       (SELECT COUNT(*) FROM stock_items i LEFT JOIN s ON s.item_id = i.id
        WHERE i.ativo AND i.quantidade_minima IS NOT NULL AND COALESCE(s.b, 0) <= i.quantidade_minima) AS critical
