SELECT id, CASE WHEN ativo THEN status_ocupacao ELSE 'INATIVO' END AS status FROM locations
