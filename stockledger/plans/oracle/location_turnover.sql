WITH m AS (SELECT DISTINCT id, origem_id, destino_id FROM movements),
ends AS (SELECT origem_id AS location_id FROM m WHERE origem_id IS NOT NULL AND origem_id <> 0
         UNION ALL
         SELECT destino_id FROM m WHERE destino_id IS NOT NULL AND destino_id <> 0)
SELECT location_id, COUNT(*) AS touches FROM ends GROUP BY location_id
