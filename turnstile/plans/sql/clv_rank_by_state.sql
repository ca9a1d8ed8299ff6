-- clv_rank_by_state: what the query of this name returns, stated in DuckDB SQL over the raw tables.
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
), rfm AS (
    SELECT v.guest_id, g.full_name AS customer,
           CAST(DATE '2026-01-01' - CASE WHEN regexp_full_match(substr(max(v.visit_date), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(max(v.visit_date), 1, 10), '%Y-%m-%d') AS DATE) END AS INTEGER) AS recency,
           count(v.visit_id) AS frequency, sum(v.spend_cents_clean) AS cents, g.home_state_clean
    FROM vc v JOIN gc g ON v.guest_id = g.guest_id GROUP BY v.guest_id, g.full_name, g.home_state_clean
)
SELECT home_state_clean AS home_state, customer, cents / 100.0 AS customer_lifetime_value,
       CAST(rank() OVER (PARTITION BY home_state_clean ORDER BY cents DESC NULLS LAST) AS INTEGER) AS clv_rank
FROM rfm
