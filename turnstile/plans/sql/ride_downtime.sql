-- ride_downtime: every pair of attraction and park hour without a ride, gathered into islands, in DuckDB SQL over the raw tables.
WITH canonical AS (
    SELECT attraction_id AS id, min(attraction_id) OVER (PARTITION BY trim(translate(upper(attraction_name), '-!?.,', ' '))) AS attraction_id FROM dim_attraction
), rides AS (
    SELECT DISTINCT c.attraction_id, CAST(try_strptime(substr(v.visit_date, 1, 10), '%Y-%m-%d') AS DATE) AS d, CAST(substr(e.ride_time, 1, 2) AS INTEGER) AS h
    FROM fact_ride_events e JOIN canonical c ON c.id = e.attraction_id JOIN fact_visits v ON v.visit_id = e.visit_id
    WHERE regexp_matches(e.ride_time, '^([01][0-9]|2[0-3]):') AND regexp_matches(v.visit_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
), hours AS (SELECT d, h, row_number() OVER (ORDER BY d, h) AS n FROM (SELECT DISTINCT d, h FROM rides WHERE d IS NOT NULL)),
numbered AS (SELECT attraction_id, n FROM rides JOIN hours USING (d, h)),
spans AS (SELECT attraction_id, min(n) AS lo, max(n) AS hi FROM numbered GROUP BY attraction_id),
idle AS (
    SELECT s.attraction_id, h.d, h.h, h.n, h.n - row_number() OVER (PARTITION BY s.attraction_id ORDER BY h.n) AS island
    FROM spans s JOIN hours h ON h.n BETWEEN s.lo AND s.hi WHERE NOT EXISTS (SELECT 1 FROM numbered r WHERE r.attraction_id = s.attraction_id AND r.n = h.n)
)
SELECT attraction_id, arg_min(d, n) AS first_date, arg_min(h, n) AS first_hour, arg_max(d, n) AS last_date, arg_max(h, n) AS last_hour, count(*) AS park_hours
FROM idle GROUP BY attraction_id, island
