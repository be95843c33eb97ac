SELECT t, ROW_NUMBER() OVER (PARTITION BY t ORDER BY nome COLLATE pt, id), id, nome FROM (
  SELECT 'stock_items' AS t, id, nome FROM stock_items
  UNION ALL SELECT 'categories', id, nome FROM categories
  UNION ALL SELECT 'locations', id, nome FROM locations)
