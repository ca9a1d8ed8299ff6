-- spend_delta: what the query of this name returns, stated in DuckDB SQL over the raw tables.
WITH vc AS (
    SELECT visit_id, guest_id, ticket_type_id, visit_date,
           CAST(strftime(CASE WHEN regexp_full_match(substr(visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d') AS DATE) END, '%Y%m%d') AS INTEGER) AS date_id,
           party_size, entry_time, exit_time, total_spend_cents, promotion_code, ingested_at,
           CASE WHEN regexp_full_match(upper(total_spend_cents), '(USD|[0-9$, ])*') THEN TRY_CAST(array_to_string(regexp_extract_all(total_spend_cents, '[0-9]+'), '') AS BIGINT) END AS spend_cents_clean,
           coalesce(nullif(array_to_string(regexp_extract_all(upper(promotion_code), '[^-_. ]+'), ''), ''), 'NONE') AS promotion_code_clean,
           CASE WHEN regexp_full_match(substr(visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM fact_visits
), p AS (
    SELECT guest_id, party_size, spend_cents_clean AS cents, CAST((coalesce(TRY_CAST(nullif(regexp_extract(substr(exit_time, 1, 2), '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER), CASE WHEN substr(exit_time, 1, 2) IS NULL THEN NULL ELSE 0 END) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(substr(exit_time, 4, 2), '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER), CASE WHEN substr(exit_time, 4, 2) IS NULL THEN NULL ELSE 0 END)) - (coalesce(TRY_CAST(nullif(regexp_extract(substr(entry_time, 1, 2), '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER), CASE WHEN substr(entry_time, 1, 2) IS NULL THEN NULL ELSE 0 END) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(substr(entry_time, 4, 2), '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER), CASE WHEN substr(entry_time, 4, 2) IS NULL THEN NULL ELSE 0 END)) AS INTEGER) AS stay_duration_minutes,
           lag(spend_cents_clean, 1, 0) OVER (PARTITION BY guest_id ORDER BY visit_date NULLS FIRST, visit_id) AS lag_cents
    FROM vc WHERE spend_cents_clean IS NOT NULL
)
SELECT guest_id, cents / 100.0 AS spend_dollars, lag_cents / 100.0 AS lag_spend_dollars, (cents - lag_cents) / 100.0 AS delta_vs_prior_visit,
       party_size, stay_duration_minutes
FROM p WHERE party_size > 1
