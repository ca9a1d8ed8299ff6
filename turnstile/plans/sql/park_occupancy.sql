-- park_occupancy: every visit written out minute by minute, in DuckDB SQL over the raw tables.
WITH stays AS (
    SELECT CAST(try_strptime(substr(visit_date, 1, 10), '%Y-%m-%d') AS DATE) AS d, greatest(coalesce(party_size, 1), 1) AS people,
           TRY_CAST(split_part(entry_time, ':', 1) AS INTEGER) * 60 + TRY_CAST(substr(split_part(entry_time, ':', 2), 1, 2) AS INTEGER) AS came,
           TRY_CAST(split_part(exit_time, ':', 1) AS INTEGER) * 60 + TRY_CAST(substr(split_part(exit_time, ':', 2), 1, 2) AS INTEGER) AS went
    FROM fact_visits
    WHERE regexp_matches(visit_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND regexp_matches(entry_time, '^([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]') AND regexp_matches(exit_time, '^([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]')
), minutes AS (
    SELECT CAST(d AS TIMESTAMP) + to_minutes(m) AS t, sum(people) AS inside, sum(CASE WHEN m = came THEN people ELSE 0 END) AS entering
    FROM (SELECT *, unnest(generate_series(came, CASE WHEN went < came THEN went + 1440 ELSE went END - 1)) AS m FROM stays WHERE d IS NOT NULL AND came <> went)
    GROUP BY t
)
SELECT strftime(t, '%Y-%m-%d') AS date_iso, CAST(hour(t) AS INTEGER) AS hour, max(inside) AS peak_guests, sum(inside) / 60.0 AS average_guests, sum(entering) AS entering_guests
FROM minutes GROUP BY 1, 2
