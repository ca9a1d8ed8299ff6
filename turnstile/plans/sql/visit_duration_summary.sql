-- visit_duration_summary: what the query of this name returns, stated in DuckDB SQL over the raw tables.
SELECT CAST((coalesce(TRY_CAST(nullif(regexp_extract(substr(exit_time, 1, 2), '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER), CASE WHEN substr(exit_time, 1, 2) IS NULL THEN NULL ELSE 0 END) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(substr(exit_time, 4, 2), '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER), CASE WHEN substr(exit_time, 4, 2) IS NULL THEN NULL ELSE 0 END)) - (coalesce(TRY_CAST(nullif(regexp_extract(substr(entry_time, 1, 2), '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER), CASE WHEN substr(entry_time, 1, 2) IS NULL THEN NULL ELSE 0 END) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(substr(entry_time, 4, 2), '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER), CASE WHEN substr(entry_time, 4, 2) IS NULL THEN NULL ELSE 0 END)) AS INTEGER) AS stay_duration_minutes, count(*) AS visit_count FROM fact_visits GROUP BY 1
