WITH req AS (SELECT * FROM catalog_changes WHERE entity = 'item' AND action IN ('add', 'update')),
holders AS (SELECT lower(nome) AS ln, id FROM stock_items WHERE ativo),
p AS (
  SELECT r.change_id, r.requested_at, lower(r.nome) AS ln,
         CASE WHEN r.nome IS NULL OR r.nome = '' THEN 'name_required'
              WHEN r.category_id IS NULL THEN 'category_required'
              WHEN r.quantidade_minima IS NULL THEN 'minimum_required'
              WHEN r.action = 'update' AND NOT EXISTS (SELECT 1 FROM stock_items s WHERE s.id = r.item_id) THEN 'unknown_item'
              WHEN EXISTS (SELECT 1 FROM holders h WHERE h.ln = lower(r.nome)
                           AND (r.action = 'add' OR h.id IS DISTINCT FROM r.item_id)) THEN 'name_taken' END AS pre
  FROM req r
),
f AS (SELECT ln, MIN((requested_at, change_id)) AS first_ok FROM p WHERE pre IS NULL GROUP BY ln),
e AS (
  SELECT p.change_id,
         COALESCE(p.pre, CASE WHEN (p.requested_at, p.change_id) > f.first_ok THEN 'name_taken' END) AS err
  FROM p LEFT JOIN f ON f.ln = p.ln
)
SELECT change_id, CASE WHEN err IS NULL THEN CAST([] AS VARCHAR[]) ELSE [err] END AS errors, err IS NULL AS accepted FROM e
