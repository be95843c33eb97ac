WITH RECURSIVE c AS (SELECT DISTINCT * FROM ledger_corrections),
way AS (
  SELECT id AS entry, corrige_id AS target FROM c
  UNION SELECT way.entry, c.corrige_id FROM way JOIN c ON c.id = way.target WHERE way.target NOT IN (SELECT id FROM movements)
),
latest AS (SELECT target, MAX(entry) AS entry FROM way WHERE target IN (SELECT id FROM movements) GROUP BY target),
e AS (SELECT latest.target, c.* FROM latest JOIN c ON c.id = latest.entry)
SELECT m.id, CASE WHEN e.id IS NULL THEN m.item_id ELSE e.item_id END, CASE WHEN e.id IS NULL THEN m.origem_id ELSE e.origem_id END,
       CASE WHEN e.id IS NULL THEN m.destino_id ELSE e.destino_id END, CASE WHEN e.id IS NULL THEN m.quantidade ELSE e.quantidade END,
       CASE WHEN e.id IS NULL THEN m.tipo ELSE e.tipo END, CASE WHEN e.id IS NULL THEN m.observacao ELSE e.observacao END,
       m.created_at, CASE WHEN e.id IS NULL THEN m.updated_at ELSE e.created_at END, e.id
FROM (SELECT DISTINCT * FROM movements) m LEFT JOIN e ON e.target = m.id WHERE e.id IS NULL OR lower(trim(e.tipo)) <> 'estorno'
