-- attraction_rating_trend: what the query of this name returns, stated in DuckDB SQL over the raw tables.
WITH an AS (
    SELECT *, trim(translate(upper(attraction_name), '-!?.,', ' ')) AS attraction_name_clean FROM dim_attraction
), ac AS (
    SELECT an.*, min(attraction_id) OVER (PARTITION BY attraction_name_clean) AS canonical_attraction_id FROM an
), vm AS (
    SELECT visit_id,
           strftime(CASE WHEN regexp_full_match(substr(visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d') AS DATE) END, '%Y-%m') AS month
    FROM fact_visits
), g AS (
    SELECT a.canonical_attraction_id AS attraction_id, vm.month, count(*) AS rated_rides, sum(e.satisfaction_rating) AS rs
    FROM fact_ride_events e
    JOIN vm ON vm.visit_id = e.visit_id
    JOIN ac a ON a.attraction_id = e.attraction_id
    WHERE e.satisfaction_rating IS NOT NULL AND vm.month IS NOT NULL
    GROUP BY 1, 2
), r AS (
    SELECT attraction_id, month, rated_rides,
           sign(rs) * ((2 * abs(CAST(rs AS HUGEINT)) * 100 + rated_rides) // (2 * rated_rides)) / 100.0 AS average_rating
    FROM g
)
SELECT attraction_id, month, rated_rides, average_rating,
       lag(average_rating) OVER (PARTITION BY attraction_id ORDER BY month) AS previous_average_rating,
       round(average_rating - lag(average_rating) OVER (PARTITION BY attraction_id ORDER BY month), 2) AS rating_change
FROM r
