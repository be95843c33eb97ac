WITH t AS (SELECT *, regexp_replace(data, '^\s+|\s+$', '', 'g') AS d FROM legacy_movements),
p AS (
  SELECT *, CASE
      WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN TRY_CAST(d AS TIMESTAMP)
      WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}$') THEN CAST(TRY_CAST(d AS DATE) AS TIMESTAMP)
      WHEN regexp_matches(d, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(d, '%d/%m/%Y') END AS parsed
  FROM t
)
SELECT id, item_id, origem_id, destino_id, quantidade, tipo, observacao,
       COALESCE(parsed, TIMESTAMP '2026-12-31 00:00:00') AS created_at, TIMESTAMP '2026-12-31 00:00:00' AS updated_at,
       CASE WHEN parsed IS NOT NULL THEN 'parsed'
            WHEN data IS NULL OR regexp_replace(data, '\s', '', 'g') = '' THEN 'missing' ELSE 'invalid' END AS date_status
FROM p
