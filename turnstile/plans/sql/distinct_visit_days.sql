-- distinct_visit_days: what the query of this name returns, stated in DuckDB SQL over the raw tables.
SELECT count(*) AS count_of_distinct_days FROM (SELECT DISTINCT visit_date FROM fact_visits) t
