WITH m AS (SELECT DISTINCT id, item_id, quantidade FROM movements WHERE quantidade > 0),
u AS (SELECT item_id, quantile_disc(quantidade, 0.5) AS usual FROM m GROUP BY item_id)
SELECT m.id, m.item_id, m.quantidade, u.usual FROM m JOIN u USING (item_id) WHERE m.quantidade >= 10 * u.usual
