-- wait_time_distribution: what the query of this name returns, stated in DuckDB SQL over the raw tables.
SELECT coalesce(wait_minutes, 0) AS wait_minutes, count(*) AS frequency_of_wait_time FROM fact_ride_events GROUP BY 1
