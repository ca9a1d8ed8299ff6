-- calendar_daily_visits: what the query of this name returns, stated in DuckDB SQL over the raw tables.
WITH vc AS (
    SELECT visit_id, guest_id, ticket_type_id, visit_date,
           CAST(strftime(CASE WHEN regexp_full_match(substr(visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d') AS DATE) END, '%Y%m%d') AS INTEGER) AS date_id,
           party_size, entry_time, exit_time, total_spend_cents, promotion_code, ingested_at,
           CASE WHEN regexp_full_match(upper(total_spend_cents), '(USD|[0-9$, ])*') THEN TRY_CAST(array_to_string(regexp_extract_all(total_spend_cents, '[0-9]+'), '') AS BIGINT) END AS spend_cents_clean,
           coalesce(nullif(array_to_string(regexp_extract_all(upper(promotion_code), '[^-_. ]+'), ''), ''), 'NONE') AS promotion_code_clean,
           CASE WHEN regexp_full_match(substr(visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM fact_visits
), cal AS (
    SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id, strftime(day, '%Y-%m-%d') AS date_iso,
           dayname(day) AS day_name, CASE WHEN isodow(day) >= 6 THEN 1 ELSE 0 END AS is_weekend,
           CASE WHEN month(day) IN (12, 1, 2) THEN 'Winter' WHEN month(day) IN (3, 4, 5) THEN 'Spring'
                WHEN month(day) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
    FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM vc) s
)
SELECT c.date_iso, c.day_name, c.is_weekend, count(DISTINCT v.visit_id) AS daily_visits
FROM cal c LEFT JOIN vc v ON v.date_id = c.date_id GROUP BY 1, 2, 3
