-- ticket_change_paths: what the query of this name returns, stated in DuckDB SQL over the raw tables.
WITH v AS (
    SELECT f.visit_id, f.guest_id, t.ticket_type_name,
           CASE WHEN regexp_full_match(substr(f.visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(f.visit_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM fact_visits f JOIN dim_ticket t ON t.ticket_type_id = f.ticket_type_id
    WHERE f.guest_id IN (SELECT guest_id FROM dim_guest)
), p AS (
    SELECT guest_id, ticket_type_name AS to_ticket,
           lag(ticket_type_name) OVER (PARTITION BY guest_id ORDER BY d, visit_id) AS from_ticket
    FROM v WHERE d IS NOT NULL
)
SELECT from_ticket, to_ticket, count(*) AS transitions, count(DISTINCT guest_id) AS guests
FROM p WHERE from_ticket IS NOT NULL GROUP BY 1, 2
