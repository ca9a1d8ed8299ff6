-- monthly_revenue: what the query of this name returns, stated in DuckDB SQL over the raw tables.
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
), m AS (
    SELECT strftime(v.d, '%Y-%m') AS month, date_trunc('month', v.d) AS ms, count(*) AS visit_count,
           sum(v.spend_cents_clean) AS spend, sum(p.purchase_cents) AS park
    FROM vc v LEFT JOIN ppv p ON p.visit_id = v.visit_id WHERE v.d IS NOT NULL GROUP BY 1, 2
)
SELECT m.month, m.visit_count, m.spend / 100.0 AS visit_revenue, m.park / 100.0 AS in_park_revenue,
       prev.spend / 100.0 AS previous_month_visit_revenue
FROM m LEFT JOIN m prev ON prev.ms = m.ms - INTERVAL 1 MONTH
