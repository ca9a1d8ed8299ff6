-- visit_date_range: what the query of this name returns, stated in DuckDB SQL over the raw tables.
SELECT min(visit_date) || ' - ' || max(visit_date) AS date_range FROM fact_visits
