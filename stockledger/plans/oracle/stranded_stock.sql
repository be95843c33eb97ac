WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade FROM movements),
b AS (
  SELECT item_id, location_id, SUM(q) AS balance FROM (
    SELECT item_id, destino_id AS location_id, quantidade AS q FROM m
    UNION ALL SELECT item_id, origem_id, -quantidade FROM m)
  WHERE location_id <> 0 GROUP BY 1, 2 HAVING SUM(q) > 0
)
SELECT b.item_id, CASE WHEN i.id IS NULL THEN 'Desconhecido' ELSE i.nome END,
       CASE WHEN i.id IS NULL THEN 'unknown' WHEN i.ativo THEN 'active' ELSE 'inactive' END AS item_state,
       b.location_id, CASE WHEN l.id IS NULL THEN 'Desconhecido' ELSE l.nome END,
       CASE WHEN l.id IS NULL THEN 'unknown' WHEN l.ativo THEN 'active' ELSE 'inactive' END AS location_state, b.balance
FROM b LEFT JOIN stock_items i ON i.id = b.item_id LEFT JOIN locations l ON l.id = b.location_id
WHERE i.ativo IS NOT TRUE OR l.ativo IS NOT TRUE
