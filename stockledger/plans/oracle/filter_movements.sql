SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade, tipo, observacao, created_at, updated_at FROM movements
