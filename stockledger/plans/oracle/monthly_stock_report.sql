WITH m AS (SELECT DISTINCT id, item_id, origem_id, destino_id, quantidade, tipo, created_at FROM movements),
legs AS (
  SELECT item_id, destino_id AS loc, created_at, quantidade AS came, 0 AS went, 0 AS lost FROM m
  UNION ALL SELECT item_id, origem_id, created_at, 0, quantidade, CASE WHEN tipo = 'Perda' THEN quantidade ELSE 0 END FROM m
),
months AS (
  SELECT item_id, loc, CAST(date_trunc('month', created_at) AS DATE) AS month, SUM(came) AS came, SUM(went) AS went, SUM(lost) AS lost
  FROM legs WHERE loc <> 0 GROUP BY 1, 2, 3
),
closing AS (
  SELECT *, SUM(came - went) OVER (PARTITION BY item_id, loc ORDER BY month NULLS FIRST) AS closing FROM months
)
SELECT item_id, loc, month, closing - came + went, came, went, lost, closing FROM closing WHERE month IS NOT NULL
