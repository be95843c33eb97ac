WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade FROM movements),
b AS (
  SELECT item_id, loc, SUM(q) AS b FROM (
    SELECT item_id, destino_id AS loc, quantidade AS q FROM m UNION ALL SELECT item_id, origem_id, -quantidade FROM m) GROUP BY 1, 2
),
short AS (
  SELECT i.id AS item_id, i.quantidade_minima - COALESCE(b.b, 0) AS missing
  FROM stock_items i LEFT JOIN b ON b.item_id = i.id AND b.loc = 1 WHERE i.ativo AND i.quantidade_minima > COALESCE(b.b, 0)
),
source AS (
  SELECT item_id, loc, b, missing, SUM(b) OVER w - b AS before, ROW_NUMBER() OVER w AS step
  FROM b JOIN short USING (item_id) JOIN locations l ON l.id = b.loc
  WHERE b > 0 AND l.tipo = 'APARTAMENTO' AND l.ativo IS NOT TRUE AND l.id NOT IN (0, 1)
  WINDOW w AS (PARTITION BY item_id ORDER BY b DESC, loc ROWS UNBOUNDED PRECEDING)
),
used AS (SELECT *, LEAST(b, missing - before) AS q FROM source WHERE before < missing)
SELECT item_id, step, 'Transferência', loc, 1, q FROM used
UNION ALL
SELECT s.item_id, COUNT(u.loc) + 1, 'Compra', NULL, 1, s.missing - COALESCE(SUM(u.q), 0)
FROM short s LEFT JOIN used u USING (item_id) GROUP BY s.item_id, s.missing HAVING s.missing > COALESCE(SUM(u.q), 0)
