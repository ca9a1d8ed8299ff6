-- wait_satisfaction_by_attraction: what the query of this name returns, stated in DuckDB SQL over the raw tables.
WITH an AS (
    SELECT *, trim(translate(upper(attraction_name), '-!?.,', ' ')) AS attraction_name_clean FROM dim_attraction
), ac AS (
    SELECT an.*, min(attraction_id) OVER (PARTITION BY attraction_name_clean) AS canonical_attraction_id FROM an
), b AS (
    SELECT a.canonical_attraction_id AS attraction_id, e.satisfaction_rating AS r,
           CASE WHEN coalesce(e.wait_minutes, 0) = 0 THEN 'No Wait' WHEN coalesce(e.wait_minutes, 0) BETWEEN 1 AND 15 THEN 'Short Wait'
                WHEN coalesce(e.wait_minutes, 0) BETWEEN 16 AND 30 THEN 'Medium Wait' WHEN coalesce(e.wait_minutes, 0) BETWEEN 31 AND 45 THEN 'Long Wait'
                WHEN coalesce(e.wait_minutes, 0) > 45 THEN 'Very Long Wait' ELSE 'Unknown' END AS wait_bucket
    FROM fact_ride_events e JOIN ac a ON e.attraction_id = a.attraction_id
), g AS (
    SELECT attraction_id, wait_bucket, count(*) AS rides, count(r) AS rated_rides, sum(r) AS rs,
           count(*) FILTER (WHERE r <= 2) AS low
    FROM b GROUP BY 1, 2
)
SELECT attraction_id, wait_bucket, rides, rated_rides,
       CASE WHEN rated_rides > 0 AND rs IS NOT NULL THEN sign(rs) * ((2 * abs(CAST(rs AS HUGEINT)) * 100 + rated_rides) // (2 * rated_rides)) / 100.0 END AS average_rating,
       CASE WHEN rated_rides > 0 THEN low / rated_rides END AS low_rating_share
FROM g
