WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade, tipo, observacao, created_at FROM movements)
SELECT ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS position,
       id, item_id, origem_id, destino_id, quantidade, tipo, observacao, created_at
FROM m ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 10
