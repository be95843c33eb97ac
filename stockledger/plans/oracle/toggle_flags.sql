WITH c AS (
  SELECT entity, CASE WHEN entity = 'item' THEN item_id ELSE location_id END AS id, action, requested_at, change_id
  FROM catalog_changes
  WHERE (action = 'toggle_active' AND entity IN ('item', 'location')) OR (action = 'toggle_status' AND entity = 'location')
),
base AS (
  SELECT 'item' AS entity, id, ativo, CAST(NULL AS VARCHAR) AS status_ocupacao, updated_at FROM stock_items
  UNION ALL SELECT 'location', id, ativo, status_ocupacao, updated_at FROM locations
),
k AS (
  SELECT c.*, b.ativo AS a0,
         COUNT(*) FILTER (WHERE c.action = 'toggle_active') OVER (PARTITION BY c.entity, c.id ORDER BY c.requested_at, c.change_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS acts_before
  FROM c JOIN base b ON b.entity = c.entity AND b.id = c.id
),
applied AS (
  SELECT * FROM k
  WHERE action = 'toggle_active'
     OR (CASE WHEN acts_before = 0 THEN a0 ELSE (COALESCE(a0, FALSE) <> (acts_before % 2 = 1)) END) IS TRUE
),
s AS (
  SELECT entity, id, COUNT(*) FILTER (WHERE action = 'toggle_active') AS n_act,
         COUNT(*) FILTER (WHERE action = 'toggle_status') AS n_status, MAX(requested_at) AS last_t
  FROM applied GROUP BY entity, id
)
SELECT b.entity, b.id,
       CASE WHEN COALESCE(s.n_act, 0) = 0 THEN b.ativo ELSE (COALESCE(b.ativo, FALSE) <> (s.n_act % 2 = 1)) END AS ativo,
       CASE WHEN b.entity = 'item' THEN NULL
            WHEN COALESCE(s.n_status, 0) = 0 THEN b.status_ocupacao
            WHEN s.n_status % 2 = 1 THEN (CASE WHEN b.status_ocupacao = 'DISPONIVEL' THEN 'OCUPADO' ELSE 'DISPONIVEL' END)
            ELSE (CASE WHEN b.status_ocupacao = 'DISPONIVEL' THEN 'DISPONIVEL' ELSE 'OCUPADO' END) END AS status_ocupacao,
       COALESCE(s.last_t, b.updated_at) AS updated_at
FROM base b LEFT JOIN s ON s.entity = b.entity AND s.id = b.id
