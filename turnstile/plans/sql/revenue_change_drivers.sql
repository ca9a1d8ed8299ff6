-- revenue_change_drivers: each visit priced on its own, in DuckDB SQL over the raw tables.
WITH spent AS (
    SELECT date_trunc('quarter', CAST(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d') AS DATE))::DATE AS q, ticket_type_id AS t,
           CASE WHEN regexp_full_match(upper(total_spend_cents), '(USD|[0-9$, ])*') THEN TRY_CAST(array_to_string(regexp_extract_all(total_spend_cents, '[0-9]+'), '') AS BIGINT) END / 100.0 AS dollars
    FROM fact_visits WHERE regexp_full_match(substr(visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), kept AS (SELECT * FROM spent WHERE q IS NOT NULL AND dollars IS NOT NULL),
quarters AS (SELECT q, count(*) AS n, sum(dollars) AS revenue, avg(dollars) AS mean FROM kept GROUP BY q),
kinds AS (SELECT q, t, avg(dollars) AS mean FROM kept GROUP BY q, t)
SELECT k.q AS quarter_start, count(*) AS visit_count, sum(k.dollars) AS revenue, sum(k.dollars) - any_value(p.revenue) AS revenue_change,
       (count(*) - any_value(p.n)) * any_value(p.mean) AS visit_effect,
       sum(coalesce(b.mean, p.mean) - p.mean) AS mix_effect, sum(k.dollars - coalesce(b.mean, p.mean)) AS spend_effect
FROM kept k LEFT JOIN quarters p ON p.q = k.q - INTERVAL 3 MONTH LEFT JOIN kinds b ON b.q = k.q - INTERVAL 3 MONTH AND b.t IS NOT DISTINCT FROM k.t
GROUP BY k.q
