WITH r AS (
  SELECT request_id, edit_of, item_id, origem_id,
         TRY_CAST(regexp_replace(quantidade, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DECIMAL(18,3)) AS q,
         regexp_matches(regexp_replace(quantidade, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                        '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AS is_num
  FROM movement_requests
  WHERE tipo IN ('Transferência', 'Perda', 'Ajuste', 'Retorno') AND item_id IS NOT NULL AND origem_id IS NOT NULL
),
m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade FROM movements),
a AS (
  SELECT r.request_id, r.q,
         CAST(COALESCE(SUM(CASE WHEN m.id IS DISTINCT FROM r.edit_of AND m.destino_id = r.origem_id THEN m.quantidade ELSE 0 END)
                - SUM(CASE WHEN m.id IS DISTINCT FROM r.edit_of AND m.origem_id = r.origem_id THEN m.quantidade ELSE 0 END), 0) AS DECIMAL(28,3)) AS available
  FROM r LEFT JOIN m ON m.item_id = r.item_id AND (m.origem_id = r.origem_id OR m.destino_id = r.origem_id)
  WHERE r.is_num AND r.q IS NOT NULL
  GROUP BY r.request_id, r.q
)
SELECT request_id, q AS quantity, available, q <= available AS sufficient FROM a
