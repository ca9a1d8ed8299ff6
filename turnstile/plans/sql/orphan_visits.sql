-- orphan_visits: what the query of this name returns, stated in DuckDB SQL over the raw tables.
SELECT v.visit_id, v.guest_id FROM fact_visits v LEFT JOIN dim_guest g ON g.guest_id = v.guest_id WHERE g.guest_id IS NULL
