-- visits_by_date: what the query of this name returns, stated in DuckDB SQL over the raw tables.
SELECT visit_date, count(*) AS visit_count FROM fact_visits GROUP BY visit_date
