WITH mv AS (SELECT DISTINCT * FROM movements)
SELECT 'duplicate_id' AS rule, 'categories' AS table_name, id AS row_id, 'id' AS column_name, CAST(id AS VARCHAR) AS value
FROM (SELECT DISTINCT * FROM categories) GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'duplicate_id', 'stock_items', id, 'id', CAST(id AS VARCHAR) FROM (SELECT DISTINCT * FROM stock_items) GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'duplicate_id', 'locations', id, 'id', CAST(id AS VARCHAR) FROM (SELECT DISTINCT * FROM locations) GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'duplicate_id', 'movements', id, 'id', CAST(id AS VARCHAR) FROM mv GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'duplicate_name', 'categories', id, 'nome', nome FROM (SELECT DISTINCT id, nome FROM categories)
  WHERE nome IN (SELECT nome FROM categories GROUP BY nome HAVING COUNT(DISTINCT id) > 1)
UNION ALL SELECT 'duplicate_name', 'stock_items', id, 'nome', nome FROM (SELECT DISTINCT id, nome FROM stock_items)
  WHERE nome IN (SELECT nome FROM stock_items GROUP BY nome HAVING COUNT(DISTINCT id) > 1)
UNION ALL SELECT 'duplicate_name', 'locations', id, 'nome', nome FROM (SELECT DISTINCT id, nome FROM locations)
  WHERE nome IN (SELECT nome FROM locations GROUP BY nome HAVING COUNT(DISTINCT id) > 1)
UNION ALL SELECT DISTINCT 'null_required', 'categories', id, 'nome', NULL FROM categories WHERE nome IS NULL
UNION ALL SELECT DISTINCT 'null_required', 'stock_items', id, 'nome', NULL FROM stock_items WHERE nome IS NULL
UNION ALL SELECT DISTINCT 'null_required', 'locations', id, 'nome', NULL FROM locations WHERE nome IS NULL
UNION ALL SELECT DISTINCT 'null_required', 'locations', id, 'tipo', NULL FROM locations WHERE tipo IS NULL
UNION ALL SELECT DISTINCT 'null_required', 'movements', id, 'item_id', NULL FROM movements WHERE item_id IS NULL
UNION ALL SELECT DISTINCT 'null_required', 'movements', id, 'quantidade', NULL FROM movements WHERE quantidade IS NULL
UNION ALL SELECT DISTINCT 'null_required', 'movements', id, 'tipo', NULL FROM movements WHERE tipo IS NULL
UNION ALL SELECT DISTINCT 'orphan_category', 'stock_items', id, 'category_id', CAST(category_id AS VARCHAR) FROM stock_items
  WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories)
UNION ALL SELECT DISTINCT 'orphan_item', 'movements', id, 'item_id', CAST(item_id AS VARCHAR) FROM movements
  WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT id FROM stock_items)
UNION ALL SELECT DISTINCT 'orphan_source', 'movements', id, 'origem_id', CAST(origem_id AS VARCHAR) FROM movements
  WHERE origem_id IS NOT NULL AND origem_id <> 0 AND origem_id NOT IN (SELECT id FROM locations)
UNION ALL SELECT DISTINCT 'orphan_destination', 'movements', id, 'destino_id', CAST(destino_id AS VARCHAR) FROM movements
  WHERE destino_id IS NOT NULL AND destino_id <> 0 AND destino_id NOT IN (SELECT id FROM locations)
