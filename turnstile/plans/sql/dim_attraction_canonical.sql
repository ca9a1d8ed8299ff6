-- dim_attraction_canonical: what the query of this name returns, stated in DuckDB SQL over the raw tables.
WITH an AS (
    SELECT *, trim(translate(upper(attraction_name), '-!?.,', ' ')) AS attraction_name_clean FROM dim_attraction
), ac AS (
    SELECT an.*,
           min(attraction_id) OVER (PARTITION BY attraction_name_clean) AS canonical_attraction_id,
           CASE WHEN count(*) OVER (PARTITION BY attraction_name_clean) > 1 THEN 1 ELSE 0 END AS has_duplicate_name
    FROM an
)
SELECT canonical_attraction_id AS attraction_id, attraction_name_clean, category, min_height_cm, opened_date FROM ac WHERE attraction_id = canonical_attraction_id
