-- item_sales_ranking: what the query of this name returns, stated in DuckDB SQL over the raw tables.
WITH pc AS (
    SELECT purchase_id, visit_id, category, item_name, amount_cents, payment_method,
           CASE WHEN regexp_full_match(upper(amount_cents), '(USD|[0-9$, ])*') THEN TRY_CAST(array_to_string(regexp_extract_all(amount_cents, '[0-9]+'), '') AS BIGINT) END AS amount_cents_clean,
           trim(upper(payment_method)) AS payment_method_clean
    FROM fact_purchases
), i AS (
    SELECT trim(item_name) AS item_name, count(*) AS purchase_count, count(amount_cents_clean) AS parsed_count, sum(amount_cents_clean) AS cents
    FROM pc GROUP BY 1
)
SELECT item_name, purchase_count, parsed_count, cents / 100.0 AS revenue,
       CAST(rank() OVER (ORDER BY cents DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM i
