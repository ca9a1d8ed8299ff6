-- ticket_type_revenue: what the query of this name returns, stated in DuckDB SQL over the raw tables.
WITH vc AS (
    SELECT visit_id, guest_id, ticket_type_id, visit_date,
           CAST(strftime(CASE WHEN regexp_full_match(substr(visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d') AS DATE) END, '%Y%m%d') AS INTEGER) AS date_id,
           party_size, entry_time, exit_time, total_spend_cents, promotion_code, ingested_at,
           CASE WHEN regexp_full_match(upper(total_spend_cents), '(USD|[0-9$, ])*') THEN TRY_CAST(array_to_string(regexp_extract_all(total_spend_cents, '[0-9]+'), '') AS BIGINT) END AS spend_cents_clean,
           coalesce(nullif(array_to_string(regexp_extract_all(upper(promotion_code), '[^-_. ]+'), ''), ''), 'NONE') AS promotion_code_clean,
           CASE WHEN regexp_full_match(substr(visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM fact_visits
)
SELECT t.ticket_type_id, t.ticket_type_name, t.base_price_cents / 100.0 AS base_price_dollar, count(v.visit_id) AS visit_count,
       count(v.spend_cents_clean) AS parsed_visit_count, sum(v.spend_cents_clean) / 100.0 AS spend_total,
       CASE WHEN (count(v.spend_cents_clean)) > 0 AND (sum(v.spend_cents_clean)) IS NOT NULL THEN sign(sum(v.spend_cents_clean)) * ((2 * abs(CAST(sum(v.spend_cents_clean) AS HUGEINT)) * 1 + (count(v.spend_cents_clean))) // (2 * (count(v.spend_cents_clean)))) / 100.0 END AS average_spend
FROM dim_ticket t LEFT JOIN vc v ON v.ticket_type_id = t.ticket_type_id GROUP BY 1, 2, 3
