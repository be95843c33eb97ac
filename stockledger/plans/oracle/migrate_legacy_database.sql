WITH new_names AS (
  SELECT DISTINCT categoria FROM legacy_items WHERE categoria IS NOT NULL AND categoria NOT IN (SELECT nome FROM categories)
),
d AS (SELECT regexp_replace(data, '^\s+|\s+$', '', 'g') AS t FROM legacy_movements),
p AS (
  SELECT CASE
      WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN TRY_CAST(t AS TIMESTAMP)
      WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}$') THEN CAST(TRY_CAST(t AS DATE) AS TIMESTAMP)
      WHEN regexp_matches(t, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(t, '%d/%m/%Y') END AS parsed
  FROM d
)
SELECT 'categories' AS table_name, (SELECT COUNT(*) FROM categories) + (SELECT COUNT(*) FROM new_names) AS rows, 0 AS flagged
UNION ALL
SELECT 'stock_items', COUNT(*), COUNT(*) FILTER (WHERE regexp_replace(regexp_replace(nome, '\s+', ' ', 'g'), '^ | $', '', 'g') <> nome)
FROM legacy_items
UNION ALL
SELECT 'movements', COUNT(*), COUNT(*) FILTER (WHERE parsed IS NULL) FROM p
