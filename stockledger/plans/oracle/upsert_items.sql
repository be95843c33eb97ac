WITH req AS (SELECT * FROM catalog_changes WHERE entity = 'item' AND action IN ('add', 'update')),
holders AS (SELECT lower(nome) AS ln, id FROM stock_items WHERE ativo),
p AS (
  SELECT r.*, lower(r.nome) AS ln,
         CASE WHEN r.nome IS NULL OR r.nome = '' THEN 'name_required'
              WHEN r.category_id IS NULL THEN 'category_required'
              WHEN r.quantidade_minima IS NULL THEN 'minimum_required'
              WHEN r.action = 'update' AND NOT EXISTS (SELECT 1 FROM stock_items s WHERE s.id = r.item_id) THEN 'unknown_item'
              WHEN EXISTS (SELECT 1 FROM holders h WHERE h.ln = lower(r.nome)
                           AND (r.action = 'add' OR h.id IS DISTINCT FROM r.item_id)) THEN 'name_taken' END AS pre
  FROM req r
),
f AS (SELECT ln, MIN((requested_at, change_id)) AS first_ok FROM p WHERE pre IS NULL GROUP BY ln),
acc AS (SELECT p.* FROM p JOIN f ON f.ln = p.ln AND (p.requested_at, p.change_id) = f.first_ok WHERE p.pre IS NULL),
upd AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY requested_at DESC, change_id DESC) AS k
                 FROM acc WHERE action = 'update') WHERE k = 1
),
adds AS (
  SELECT (SELECT MAX(id) FROM stock_items) + ROW_NUMBER() OVER (ORDER BY requested_at, change_id) AS id, nome, category_id,
         quantidade_minima, requested_at FROM acc WHERE action = 'add'
)
SELECT i.id,
       CASE WHEN u.item_id IS NULL THEN i.nome ELSE u.nome END AS nome,
       CASE WHEN u.item_id IS NULL THEN i.categoria ELSE c.nome END AS categoria,
       CASE WHEN u.item_id IS NULL THEN i.category_id ELSE u.category_id END AS category_id,
       CASE WHEN u.item_id IS NULL THEN i.quantidade_minima ELSE u.quantidade_minima END AS quantidade_minima,
       i.ativo, i.created_at,
       CASE WHEN u.item_id IS NULL THEN i.updated_at ELSE u.requested_at END AS updated_at
FROM stock_items i
LEFT JOIN upd u ON u.item_id = i.id
LEFT JOIN categories c ON c.id = u.category_id
UNION ALL
SELECT a.id, a.nome, c.nome, a.category_id, a.quantidade_minima, TRUE, a.requested_at, a.requested_at
FROM adds a LEFT JOIN categories c ON c.id = a.category_id
