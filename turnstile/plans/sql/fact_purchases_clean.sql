-- fact_purchases_clean: what the query of this name returns, stated in DuckDB SQL over the raw tables.
WITH pc AS (
    SELECT purchase_id, visit_id, category, item_name, amount_cents, payment_method,
           CASE WHEN regexp_full_match(upper(amount_cents), '(USD|[0-9$, ])*') THEN TRY_CAST(array_to_string(regexp_extract_all(amount_cents, '[0-9]+'), '') AS BIGINT) END AS amount_cents_clean,
           trim(upper(payment_method)) AS payment_method_clean
    FROM fact_purchases
)
SELECT purchase_id, visit_id, category, item_name, amount_cents, payment_method, amount_cents_clean,
       amount_cents_clean / 100.0 AS amount_dollar,
       CASE WHEN amount_cents_clean IS NULL THEN 'Unknown' ELSE 'Parsed' END AS amount_dollar_status, payment_method_clean
FROM pc
