WITH a AS (SELECT * FROM catalog_changes WHERE action = 'add' AND entity = 'location'),
r AS (SELECT a.*, ROW_NUMBER() OVER (PARTITION BY nome ORDER BY requested_at, change_id) AS k FROM a),
ok AS (SELECT * FROM r WHERE nome IS NOT NULL AND nome <> '' AND k = 1 AND nome NOT IN (SELECT nome FROM locations))
SELECT id, nome, tipo, status_ocupacao, ativo, created_at, updated_at FROM locations
UNION ALL
SELECT (SELECT MAX(id) FROM locations) + ROW_NUMBER() OVER (ORDER BY requested_at, change_id), nome, 'APARTAMENTO',
       'DISPONIVEL', TRUE, requested_at, requested_at
FROM ok
