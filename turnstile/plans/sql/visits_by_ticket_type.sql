-- visits_by_ticket_type: what the query of this name returns, stated in DuckDB SQL over the raw tables.
SELECT t.ticket_type_name AS ticket_type, count(v.ticket_type_id) AS visit_count FROM fact_visits v JOIN dim_ticket t ON v.ticket_type_id = t.ticket_type_id GROUP BY 1
