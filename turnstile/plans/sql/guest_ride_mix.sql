-- guest_ride_mix: what the query of this name returns, stated in DuckDB SQL over the raw tables.
WITH r AS (
    SELECT v.guest_id, a.category, count(*) AS rides
    FROM fact_ride_events e
    JOIN fact_visits v ON v.visit_id = e.visit_id
    LEFT JOIN dim_attraction a ON a.attraction_id = e.attraction_id
    WHERE v.guest_id IN (SELECT guest_id FROM dim_guest)
    GROUP BY 1, 2
)
SELECT guest_id, category, rides, rides / sum(rides) OVER (PARTITION BY guest_id) AS ride_share
FROM r
