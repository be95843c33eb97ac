WITH m AS (SELECT DISTINCT * FROM movements),
cut AS (SELECT date_trunc('year', MAX(created_at)) AS midnight FROM m),
closed AS (SELECT m.* FROM m, cut WHERE created_at IS NULL OR created_at < midnight),
b AS (
  SELECT item_id, loc, SUM(q) AS b FROM (
    SELECT item_id, destino_id AS loc, quantidade AS q FROM closed UNION ALL SELECT item_id, origem_id, -quantidade FROM closed)
  WHERE loc <> 0 GROUP BY 1, 2 HAVING SUM(q) <> 0
)
SELECT m.* FROM m, cut WHERE created_at >= midnight
UNION ALL
SELECT (SELECT MAX(id) FROM movements) + ROW_NUMBER() OVER (ORDER BY item_id, loc), item_id, CASE WHEN b < 0 THEN loc END, CASE WHEN b > 0 THEN loc END,
       ABS(b), 'Ajuste', '', midnight - INTERVAL 1 SECOND, midnight - INTERVAL 1 SECOND FROM b, cut
