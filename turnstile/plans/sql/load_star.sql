-- load_star: what the query of this name returns, stated in DuckDB SQL over the raw tables.
SELECT 'dim_guest' AS table_name, count(*) AS row_count FROM dim_guest
UNION ALL SELECT 'dim_ticket', count(*) FROM dim_ticket
UNION ALL SELECT 'dim_attraction', count(*) FROM dim_attraction
UNION ALL SELECT 'fact_visits', count(*) FROM fact_visits
UNION ALL SELECT 'fact_purchases', count(*) FROM fact_purchases
UNION ALL SELECT 'fact_ride_events', count(*) FROM fact_ride_events
