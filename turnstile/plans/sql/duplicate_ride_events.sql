-- duplicate_ride_events: what the query of this name returns, stated in DuckDB SQL over the raw tables.
SELECT ride_event_id, count(*) AS duplicate_row FROM fact_ride_events GROUP BY ride_event_id HAVING count(*) > 1
