WITH a AS (SELECT * FROM catalog_changes WHERE action = 'add' AND entity IN ('category', 'location')),
r AS (SELECT a.*, ROW_NUMBER() OVER (PARTITION BY entity, nome ORDER BY requested_at, change_id) AS k FROM a),
taken AS (SELECT 'category' AS entity, nome FROM categories UNION SELECT 'location', nome FROM locations)
SELECT r.change_id, r.entity,
       CASE WHEN r.nome IS NULL OR r.nome = '' THEN ['name_required']
            WHEN EXISTS (SELECT 1 FROM taken t WHERE t.entity = r.entity AND t.nome = r.nome) OR r.k > 1 THEN ['name_taken']
            ELSE CAST([] AS VARCHAR[]) END AS errors,
       NOT (r.nome IS NULL OR r.nome = '' OR EXISTS (SELECT 1 FROM taken t WHERE t.entity = r.entity AND t.nome = r.nome)
            OR r.k > 1) AS accepted
FROM r
