WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade, tipo, created_at FROM movements),
legs AS (
  SELECT item_id, destino_id AS loc, created_at, quantidade AS q, 0 AS lost FROM m
  UNION ALL SELECT item_id, origem_id, created_at, -quantidade, CASE WHEN tipo = 'Perda' THEN quantidade ELSE 0 END FROM m
),
stock AS (
  SELECT loc, COUNT(*) AS n FROM (SELECT item_id, loc FROM legs GROUP BY 1, 2 HAVING SUM(q) > 0)
  WHERE item_id IN (SELECT id FROM stock_items WHERE ativo) GROUP BY loc
),
uses AS (SELECT loc, MAX(created_at) AS last, COUNT(*) AS touches, SUM(lost) AS lost FROM legs GROUP BY loc)
SELECT l.id, l.nome, CASE WHEN l.ativo THEN l.status_ocupacao ELSE 'INATIVO' END, COALESCE(s.n, 0), u.last, COALESCE(u.touches, 0),
       COALESCE(u.lost, 0), RANK() OVER (ORDER BY COALESCE(u.touches, 0) DESC)
FROM locations l LEFT JOIN stock s ON s.loc = l.id LEFT JOIN uses u ON u.loc = l.id WHERE l.tipo = 'APARTAMENTO'
