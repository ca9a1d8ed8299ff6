-- guest_visit_frequency_bands: what the query of this name returns, stated in DuckDB SQL over the raw tables.
WITH vc AS (
    SELECT visit_id, guest_id, ticket_type_id, visit_date,
           CAST(strftime(CASE WHEN regexp_full_match(substr(visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d') AS DATE) END, '%Y%m%d') AS INTEGER) AS date_id,
           party_size, entry_time, exit_time, total_spend_cents, promotion_code, ingested_at,
           CASE WHEN regexp_full_match(upper(total_spend_cents), '(USD|[0-9$, ])*') THEN TRY_CAST(array_to_string(regexp_extract_all(total_spend_cents, '[0-9]+'), '') AS BIGINT) END AS spend_cents_clean,
           coalesce(nullif(array_to_string(regexp_extract_all(upper(promotion_code), '[^-_. ]+'), ''), ''), 'NONE') AS promotion_code_clean,
           CASE WHEN regexp_full_match(substr(visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM fact_visits
), pg AS (
    SELECT guest_id, count(*) AS n, sum(spend_cents_clean) AS spend
    FROM vc WHERE guest_id IN (SELECT guest_id FROM dim_guest) GROUP BY guest_id
)
SELECT CASE WHEN n = 1 THEN '1' WHEN n BETWEEN 2 AND 3 THEN '2-3' WHEN n BETWEEN 4 AND 10 THEN '4-10' ELSE '11+' END AS visit_band,
       count(*) AS guest_count, sum(n) AS visit_count, sum(spend) / 100.0 AS visit_revenue,
       ((2 * sum(n) * 100 + count(*)) // (2 * count(*))) / 100.0 AS average_visits_per_guest
FROM pg GROUP BY 1
