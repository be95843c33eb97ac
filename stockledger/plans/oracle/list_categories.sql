SELECT ROW_NUMBER() OVER (ORDER BY nome, id) AS position, id, nome FROM categories
