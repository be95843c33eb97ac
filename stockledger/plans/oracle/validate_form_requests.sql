WITH r AS (
  SELECT request_id, formulario, tipo, origem_id, destino_id, quantidade,
         regexp_replace(quantidade, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t
  FROM movement_requests WHERE formulario IN ('CARTAO_ITEM', 'APARTAMENTO', 'PAINEL')
),
p AS (
  SELECT *, CASE WHEN regexp_matches(t, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(t AS DECIMAL(18,3)) END AS q,
         regexp_matches(t, '^[+-]?[0-9]+$') AS is_int
  FROM r
),
e AS (
  SELECT request_id,
         q AS quantity,
         CASE WHEN quantidade IS NULL OR quantidade = '' THEN 'quantity_required'
              WHEN formulario = 'CARTAO_ITEM' AND (NOT is_int OR q IS NULL) THEN 'not_a_number'
              WHEN formulario <> 'CARTAO_ITEM' AND q IS NULL THEN 'not_a_number'
              WHEN formulario = 'CARTAO_ITEM' AND q <= 0 THEN 'not_positive'
              WHEN formulario = 'CARTAO_ITEM' AND tipo = 'Transferência' AND COALESCE(origem_id, 0) = 0
                   AND COALESCE(destino_id, 0) = 0 THEN 'end_required'
              WHEN formulario = 'APARTAMENTO' AND destino_id IS NULL THEN 'destination_required' END AS err
  FROM p
)
SELECT request_id, quantity, CASE WHEN err IS NULL THEN CAST([] AS VARCHAR[]) ELSE [err] END AS errors, err IS NULL AS accepted
FROM e
