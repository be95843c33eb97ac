WITH r AS (
  SELECT request_id, edit_of, item_id, tipo, quantidade, observacao, requested_at,
         CASE WHEN tipo = 'Compra' THEN NULL ELSE origem_id END AS origem_id,
         CASE WHEN tipo = 'Compra' THEN COALESCE(destino_id, 1) WHEN tipo = 'Perda' THEN NULL ELSE destino_id END AS destino_id,
         CASE WHEN regexp_matches(regexp_replace(quantidade, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                                  '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(quantidade, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DECIMAL(18,3)) END AS q
  FROM movement_requests WHERE formulario = 'MOVIMENTACAO'
),
m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade FROM movements),
a AS (
  SELECT r.request_id,
         COALESCE(SUM(CASE WHEN m.id IS DISTINCT FROM r.edit_of AND m.destino_id = r.origem_id THEN m.quantidade ELSE 0 END)
                - SUM(CASE WHEN m.id IS DISTINCT FROM r.edit_of AND m.origem_id = r.origem_id THEN m.quantidade ELSE 0 END), 0) AS available
  FROM r LEFT JOIN m ON m.item_id = r.item_id AND (m.origem_id = r.origem_id OR m.destino_id = r.origem_id)
  GROUP BY r.request_id
),
e AS (
  SELECT r.request_id, r.q,
         list_filter([CASE WHEN r.tipo IS NULL OR r.tipo = '' THEN 'kind_required' END,
                      CASE WHEN r.item_id IS NULL THEN 'item_required' END,
                      CASE WHEN r.quantidade IS NULL OR r.quantidade = '' THEN 'quantity_required' END], lambda x: x IS NOT NULL) AS missing,
         CASE WHEN r.q IS NULL THEN 'not_a_number'
              WHEN r.q <= 0 THEN 'not_positive'
              WHEN r.tipo IN ('Transferência', 'Perda', 'Ajuste', 'Retorno') AND r.origem_id IS NULL THEN 'source_required'
              WHEN r.tipo IN ('Transferência', 'Perda', 'Ajuste', 'Retorno') AND r.q > COALESCE(a.available, 0) THEN 'insufficient_stock'
              WHEN r.tipo IN ('Transferência', 'Retorno') AND r.destino_id IS NULL THEN 'destination_required'
              WHEN r.tipo = 'Transferência' AND r.origem_id = r.destino_id THEN 'same_ends' END AS first_fail
  FROM r LEFT JOIN a ON a.request_id = r.request_id
),
ok AS (
  SELECT r.*, ROW_NUMBER() OVER (PARTITION BY r.edit_of ORDER BY r.requested_at DESC, r.request_id DESC) AS k
  FROM e JOIN r ON r.request_id = e.request_id
  WHERE r.edit_of IS NOT NULL AND len(e.missing) = 0 AND e.first_fail IS NULL
),
last AS (SELECT * FROM ok WHERE k = 1),
ledger AS (SELECT DISTINCT * FROM movements)
SELECT l.id,
       CASE WHEN a.edit_of IS NULL THEN l.item_id ELSE a.item_id END AS item_id,
       CASE WHEN a.edit_of IS NULL THEN l.origem_id ELSE a.origem_id END AS origem_id,
       CASE WHEN a.edit_of IS NULL THEN l.destino_id ELSE a.destino_id END AS destino_id,
       CASE WHEN a.edit_of IS NULL THEN l.quantidade ELSE a.q END AS quantidade,
       CASE WHEN a.edit_of IS NULL THEN l.tipo ELSE a.tipo END AS tipo,
       CASE WHEN a.edit_of IS NULL THEN l.observacao ELSE COALESCE(a.observacao, '') END AS observacao,
       l.created_at,
       CASE WHEN a.edit_of IS NULL THEN l.updated_at ELSE a.requested_at END AS updated_at
FROM ledger l LEFT JOIN last a ON a.edit_of = l.id
