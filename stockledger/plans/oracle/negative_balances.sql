WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade FROM movements),
legs AS (
  SELECT item_id, destino_id AS location_id, quantidade AS d FROM m WHERE destino_id IS NOT NULL AND destino_id <> 0
  UNION ALL
  SELECT item_id, origem_id, -quantidade FROM m WHERE origem_id IS NOT NULL AND origem_id <> 0
),
b AS (SELECT item_id, location_id, CAST(SUM(d) AS DECIMAL(28,3)) AS balance FROM legs GROUP BY 1, 2 HAVING SUM(d) < 0)
SELECT ROW_NUMBER() OVER (ORDER BY b.balance, b.item_id, b.location_id) AS rank, b.item_id,
       COALESCE(i.nome, 'Desconhecido') AS item_name, b.location_id,
       COALESCE(l.nome, 'Desconhecido') AS location_name, b.balance
FROM b LEFT JOIN stock_items i ON i.id = b.item_id LEFT JOIN locations l ON l.id = b.location_id
