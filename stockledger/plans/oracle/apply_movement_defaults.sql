SELECT request_id, formulario, item_id,
       CASE WHEN tipo = 'Compra' THEN NULL ELSE origem_id END AS origem_id,
       CASE WHEN tipo = 'Compra' THEN COALESCE(destino_id, 1) WHEN tipo = 'Perda' THEN NULL ELSE destino_id END AS destino_id,
       quantidade, tipo
FROM movement_requests
