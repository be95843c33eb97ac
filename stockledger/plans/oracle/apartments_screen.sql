WITH a AS (
  SELECT id, nome, CASE WHEN ativo THEN status_ocupacao ELSE 'INATIVO' END AS status,
         list_transform(regexp_extract_all(lower(nome), '[^0-9]+[0-9]*|[0-9]+'),
           lambda tok: {'text': regexp_extract(tok, '^[^0-9]*'),
                        'has_number': length(regexp_extract(tok, '[0-9]*$')) > 0,
                        'width': length(ltrim(regexp_extract(tok, '[0-9]*$'), '0')),
                        'digits': ltrim(regexp_extract(tok, '[0-9]*$'), '0')}) AS k
  FROM locations WHERE tipo = 'APARTAMENTO'
)
SELECT ROW_NUMBER() OVER (ORDER BY k, id) AS position, id, nome, status FROM a
