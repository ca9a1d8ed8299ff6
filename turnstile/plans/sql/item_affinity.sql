-- item_affinity: pairs by joining the items of each visit with themselves, in DuckDB SQL over the raw tables.
WITH bought AS (
    SELECT DISTINCT visit_id, trim(item_name, ' ') AS item FROM fact_purchases
    WHERE item_name IS NOT NULL AND visit_id IN (SELECT visit_id FROM fact_visits)
), single AS (SELECT item, count(*) AS n FROM bought GROUP BY item)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_visits, any_value(sa.n) AS item_a_visits, any_value(sb.n) AS item_b_visits,
       count(*)::DOUBLE * (SELECT count(DISTINCT visit_id) FROM bought) / (any_value(sa.n) * any_value(sb.n)) AS lift
FROM bought a JOIN bought b ON a.visit_id = b.visit_id AND a.item < b.item JOIN single sa ON sa.item = a.item JOIN single sb ON sb.item = b.item
GROUP BY 1, 2
