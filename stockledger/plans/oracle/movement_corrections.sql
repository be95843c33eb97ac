WITH c AS (SELECT DISTINCT id, corrige_id, item_id, COALESCE(origem_id, 0) AS o, COALESCE(destino_id, 0) AS d, quantidade, tipo FROM ledger_corrections),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY corrige_id, lower(trim(tipo)) = 'estorno' ORDER BY id) AS pair_no FROM c),
r AS (SELECT * FROM k WHERE lower(trim(tipo)) = 'estorno'),
n AS (SELECT * FROM k WHERE lower(trim(tipo)) <> 'estorno'),
known AS (
  SELECT DISTINCT id, item_id, COALESCE(origem_id, 0) AS o, COALESCE(destino_id, 0) AS d, quantidade, tipo FROM movements
  UNION ALL SELECT id, item_id, o, d, quantidade, tipo FROM c WHERE id NOT IN (SELECT id FROM movements)
)
SELECT COALESCE(r.corrige_id, n.corrige_id), COALESCE(r.pair_no, n.pair_no), r.id, n.id,
       r.item_id = m.item_id AND r.quantidade = m.quantidade AND r.o = m.d AND r.d = m.o,
       CASE WHEN n.id IS NOT NULL AND m.id IS NOT NULL THEN list_filter([
         CASE WHEN n.item_id <> m.item_id THEN 'item_id' END, CASE WHEN n.o <> m.o THEN 'origem_id' END,
         CASE WHEN n.d <> m.d THEN 'destino_id' END, CASE WHEN n.quantidade <> m.quantidade THEN 'quantidade' END,
         CASE WHEN n.tipo <> m.tipo THEN 'tipo' END], lambda x: x IS NOT NULL) END
FROM r FULL JOIN n ON r.corrige_id = n.corrige_id AND r.pair_no = n.pair_no LEFT JOIN known m ON m.id = COALESCE(r.corrige_id, n.corrige_id)
