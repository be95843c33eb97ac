WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade FROM movements),
s AS (SELECT item_id, SUM(CASE WHEN destino_id = 1 THEN quantidade ELSE 0 END)
                     - SUM(CASE WHEN origem_id = 1 THEN quantidade ELSE 0 END) AS b
      FROM m GROUP BY item_id),
c AS (SELECT i.id, i.nome, i.quantidade_minima AS min, CAST(COALESCE(s.b, 0) AS DECIMAL(28,3)) AS balance,
             CAST(i.quantidade_minima - COALESCE(s.b, 0) AS DECIMAL(29,3)) AS deficit
      FROM stock_items i LEFT JOIN s ON s.item_id = i.id
      WHERE i.ativo AND i.quantidade_minima IS NOT NULL AND COALESCE(s.b, 0) <= i.quantidade_minima)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY deficit DESC, id) AS INTEGER) AS rank, id, nome, min, balance, deficit
FROM c ORDER BY deficit DESC, id LIMIT 10
