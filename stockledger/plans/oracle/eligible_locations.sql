SELECT id, nome FROM locations WHERE ativo
