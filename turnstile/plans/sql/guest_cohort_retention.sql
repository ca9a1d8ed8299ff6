-- guest_cohort_retention: what the query of this name returns, stated in DuckDB SQL over the raw tables.
WITH vd AS (
    SELECT guest_id,
           CASE WHEN regexp_full_match(substr(visit_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM fact_visits
), gm AS (
    SELECT DISTINCT guest_id, year(d) * 12 + month(d) - 1 AS m
    FROM vd WHERE d IS NOT NULL AND guest_id IN (SELECT guest_id FROM dim_guest)
), f AS (
    SELECT guest_id, min(m) AS m0 FROM gm GROUP BY guest_id
), a AS (
    SELECT f.m0, CAST(gm.m - f.m0 AS INTEGER) AS months_since_first, count(*) AS active_guests
    FROM gm JOIN f USING (guest_id) GROUP BY 1, 2
)
SELECT printf('%04d-%02d', a.m0 // 12, a.m0 % 12 + 1) AS cohort_month, a.months_since_first, a.active_guests,
       s.active_guests AS cohort_size, a.active_guests / s.active_guests AS retention_rate
FROM a JOIN a s ON s.m0 = a.m0 AND s.months_since_first = 0
