-- photo_uptake_by_party_size: what the query of this name returns, stated in DuckDB SQL over the raw tables.
WITH e AS (
    SELECT visit_id, CASE WHEN trim(upper(coalesce(photo_purchase, ''))) = 'Y' THEN 1 ELSE 0 END AS photo
    FROM fact_ride_events
)
SELECT v.party_size, count(*) AS rides, sum(e.photo) AS photo_purchases,
       CASE WHEN count(*) > 0 THEN sum(e.photo) / count(*) END AS photo_share
FROM e JOIN fact_visits v ON v.visit_id = e.visit_id
GROUP BY v.party_size
