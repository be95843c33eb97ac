SELECT id, nome, status_ocupacao, ativo FROM locations WHERE tipo = 'APARTAMENTO'
