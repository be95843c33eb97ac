WITH new_names AS (
  SELECT DISTINCT categoria AS nome FROM legacy_items
  WHERE categoria IS NOT NULL AND categoria NOT IN (SELECT nome FROM categories)
),
added AS (SELECT (SELECT MAX(id) FROM categories) + ROW_NUMBER() OVER (ORDER BY nome) AS id, nome FROM new_names),
allc AS (SELECT id, nome FROM categories UNION ALL SELECT id, nome FROM added)
SELECT l.id, l.nome, l.categoria, c.id AS category_id, l.quantidade_minima, l.ativo,
       TIMESTAMP '2026-12-31 00:00:00' AS created_at, TIMESTAMP '2026-12-31 00:00:00' AS updated_at
FROM legacy_items l LEFT JOIN allc c ON c.nome = l.categoria
