SELECT request_id, item_id, origem_id, destino_id,
       TRY_CAST(regexp_replace(quantidade, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DECIMAL(18,3)) AS quantidade,
       'Transferência' AS tipo, COALESCE(observacao, '') AS observacao, requested_at AS created_at
FROM movement_requests
WHERE formulario = 'APARTAMENTO' AND destino_id IS NOT NULL
  AND regexp_matches(regexp_replace(quantidade, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
  AND TRY_CAST(regexp_replace(quantidade, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DECIMAL(18,3)) IS NOT NULL
