-- daily_kpis: what the query of this name returns, stated in DuckDB SQL over the raw tables.
WITH vc AS (
    SELECT visit_id, guest_id, ticket_type_id, visit_date,
           CAST(strftime(CASE WHEN regexp_full_match(substr(visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d') AS DATE) END, '%Y%m%d') AS INTEGER) AS date_id,
           party_size, entry_time, exit_time, total_spend_cents, promotion_code, ingested_at,
           CASE WHEN regexp_full_match(upper(total_spend_cents), '(USD|[0-9$, ])*') THEN TRY_CAST(array_to_string(regexp_extract_all(total_spend_cents, '[0-9]+'), '') AS BIGINT) END AS spend_cents_clean,
           coalesce(nullif(array_to_string(regexp_extract_all(upper(promotion_code), '[^-_. ]+'), ''), ''), 'NONE') AS promotion_code_clean,
           CASE WHEN regexp_full_match(substr(visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM fact_visits
), pc AS (
    SELECT purchase_id, visit_id, category, item_name, amount_cents, payment_method,
           CASE WHEN regexp_full_match(upper(amount_cents), '(USD|[0-9$, ])*') THEN TRY_CAST(array_to_string(regexp_extract_all(amount_cents, '[0-9]+'), '') AS BIGINT) END AS amount_cents_clean,
           trim(upper(payment_method)) AS payment_method_clean
    FROM fact_purchases
), ppv AS (
    SELECT visit_id, count(purchase_id) AS n_purchases, sum(amount_cents_clean) AS purchase_cents
    FROM pc WHERE amount_cents_clean IS NOT NULL GROUP BY visit_id
), cal AS (
    SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id, strftime(day, '%Y-%m-%d') AS date_iso,
           dayname(day) AS day_name, CASE WHEN isodow(day) >= 6 THEN 1 ELSE 0 END AS is_weekend,
           CASE WHEN month(day) IN (12, 1, 2) THEN 'Winter' WHEN month(day) IN (3, 4, 5) THEN 'Spring'
                WHEN month(day) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
    FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM vc) s
), rpv AS (
    SELECT visit_id, count(*) AS rides, sum(coalesce(wait_minutes, 0)) AS waits FROM fact_ride_events GROUP BY visit_id
), dk AS (
    SELECT v.date_id, count(*) AS visit_count, count(DISTINCT v.guest_id) AS guest_count, sum(v.spend_cents_clean) AS spend,
           sum(p.purchase_cents) AS park, sum(r.rides) AS rides, sum(r.waits) AS waits
    FROM vc v LEFT JOIN ppv p ON p.visit_id = v.visit_id LEFT JOIN rpv r ON r.visit_id = v.visit_id
    WHERE v.date_id IS NOT NULL GROUP BY v.date_id
)
SELECT c.date_iso, coalesce(dk.visit_count, 0) AS visit_count, coalesce(dk.guest_count, 0) AS guest_count,
       dk.spend / 100.0 AS spend_total, dk.park / 100.0 AS purchase_revenue, coalesce(dk.rides, 0) AS ride_count,
       CASE WHEN (coalesce(dk.rides, 0)) > 0 AND (dk.waits) IS NOT NULL THEN sign(dk.waits) * ((2 * abs(CAST(dk.waits AS HUGEINT)) * 100 + (coalesce(dk.rides, 0))) // (2 * (coalesce(dk.rides, 0)))) / 100.0 END AS average_wait
FROM cal c LEFT JOIN dk ON dk.date_id = c.date_id
