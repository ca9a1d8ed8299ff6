-- promo_uplift: every visit with a code beside the mean of its like without one, in DuckDB SQL over the raw tables.
WITH revenue AS (
    SELECT visit_id, sum(CASE WHEN regexp_full_match(upper(amount_cents), '(USD|[0-9$, ])*') THEN TRY_CAST(array_to_string(regexp_extract_all(amount_cents, '[0-9]+'), '') AS BIGINT) END) / 100.0 AS dollars
    FROM fact_purchases GROUP BY visit_id
), visits AS (
    SELECT coalesce(nullif(array_to_string(regexp_extract_all(upper(promotion_code), '[^-_. ]+'), ''), ''), 'NONE') AS code,
           ticket_type_id AS t, strftime(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d'), '%Y-%m') AS m, coalesce(r.dollars, 0) AS dollars
    FROM fact_visits v LEFT JOIN revenue r ON r.visit_id = v.visit_id WHERE regexp_full_match(substr(visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), plain AS (SELECT t, m, avg(dollars) AS mean FROM visits WHERE code = 'NONE' GROUP BY t, m)
SELECT code AS promotion_code_clean, count(*) AS visit_count, count(p.mean) AS matched_count, avg(v.dollars) FILTER (p.mean IS NOT NULL) AS revenue_per_visit,
       avg(p.mean) AS expected_revenue_per_visit, avg(v.dollars) FILTER (p.mean IS NOT NULL) - avg(p.mean) AS uplift
FROM visits v LEFT JOIN plain p ON p.m = v.m AND p.t IS NOT DISTINCT FROM v.t WHERE code <> 'NONE' AND v.m IS NOT NULL GROUP BY code
