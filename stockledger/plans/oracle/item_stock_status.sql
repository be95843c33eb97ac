WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade FROM movements),
s AS (SELECT item_id, SUM(CASE WHEN destino_id = 1 THEN quantidade ELSE 0 END)
                     - SUM(CASE WHEN origem_id = 1 THEN quantidade ELSE 0 END) AS b
      FROM m GROUP BY item_id)
SELECT ROW_NUMBER() OVER (ORDER BY i.nome, i.id) AS position, i.id, i.nome,
       CAST(COALESCE(s.b, 0) AS DECIMAL(28,3)) AS store_balance, i.quantidade_minima,
       CASE WHEN i.quantidade_minima IS NULL THEN NULL
            WHEN COALESCE(s.b, 0) <= i.quantidade_minima THEN 'REPOR' ELSE 'OK' END AS status
FROM stock_items i LEFT JOIN s ON s.item_id = i.id
WHERE i.ativo
