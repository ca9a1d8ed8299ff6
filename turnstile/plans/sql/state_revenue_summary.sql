-- state_revenue_summary: what the query of this name returns, stated in DuckDB SQL over the raw tables.
WITH vc AS (
    SELECT visit_id, guest_id, ticket_type_id, visit_date,
           CAST(strftime(CASE WHEN regexp_full_match(substr(visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d') AS DATE) END, '%Y%m%d') AS INTEGER) AS date_id,
           party_size, entry_time, exit_time, total_spend_cents, promotion_code, ingested_at,
           CASE WHEN regexp_full_match(upper(total_spend_cents), '(USD|[0-9$, ])*') THEN TRY_CAST(array_to_string(regexp_extract_all(total_spend_cents, '[0-9]+'), '') AS BIGINT) END AS spend_cents_clean,
           coalesce(nullif(array_to_string(regexp_extract_all(upper(promotion_code), '[^-_. ]+'), ''), ''), 'NONE') AS promotion_code_clean,
           CASE WHEN regexp_full_match(substr(visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM fact_visits
), gc AS (
    SELECT *,
           CASE trim(upper(home_state)) WHEN 'CALIFORNIA' THEN 'CA' WHEN 'NEW YORK' THEN 'NY'
                WHEN 'FLORIDA' THEN 'FL' WHEN 'TEXAS' THEN 'TX' ELSE trim(upper(home_state)) END AS home_state_clean,
           CASE WHEN trim(upper(coalesce(marketing_opt_in, ''))) IN ('YES', 'Y') THEN 'Y' ELSE 'N' END AS marketing_opt_in_clean,
           first_name || ' ' || last_name AS full_name
    FROM dim_guest
)
SELECT g.home_state_clean, count(DISTINCT v.guest_id) AS guest_count, count(*) AS visit_count,
       sum(v.spend_cents_clean) / 100.0 AS spend_total,
       CASE WHEN (count(DISTINCT v.guest_id)) > 0 AND (sum(v.spend_cents_clean)) IS NOT NULL THEN sign(sum(v.spend_cents_clean)) * ((2 * abs(CAST(sum(v.spend_cents_clean) AS HUGEINT)) * 1 + (count(DISTINCT v.guest_id))) // (2 * (count(DISTINCT v.guest_id)))) / 100.0 END AS average_spend_per_guest
FROM vc v JOIN gc g ON g.guest_id = v.guest_id GROUP BY g.home_state_clean
