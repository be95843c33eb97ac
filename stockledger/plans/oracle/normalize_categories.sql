WITH s1 AS (
  SELECT i.id, i.category_id,
         CASE WHEN (i.categoria IS NULL OR i.categoria = '') AND c.id IS NOT NULL THEN c.nome ELSE i.categoria END AS categoria
  FROM stock_items i LEFT JOIN categories c ON c.id = i.category_id
),
new_names AS (SELECT DISTINCT categoria AS nome FROM s1 WHERE categoria IS NOT NULL AND categoria NOT IN (SELECT nome FROM categories)),
added AS (SELECT (SELECT MAX(id) FROM categories) + ROW_NUMBER() OVER (ORDER BY nome) AS id, nome FROM new_names),
allc AS (SELECT id, nome FROM categories UNION ALL SELECT id, nome FROM added)
SELECT s1.id, s1.categoria, COALESCE(s1.category_id, c.id) AS category_id
FROM s1 LEFT JOIN allc c ON c.nome = s1.categoria
