-- ride_event_upsert: what the query of this name returns, stated in DuckDB SQL over the raw tables.
SELECT ride_event_id, visit_id, attraction_id, ride_time, wait_minutes, satisfaction_rating, photo_purchase, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY ride_event_id ORDER BY ingested_at DESC) AS rn FROM fact_ride_events) t WHERE rn = 1
