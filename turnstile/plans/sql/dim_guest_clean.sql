-- dim_guest_clean: what the query of this name returns, stated in DuckDB SQL over the raw tables.
WITH gc AS (
    SELECT *,
           CASE trim(upper(home_state)) WHEN 'CALIFORNIA' THEN 'CA' WHEN 'NEW YORK' THEN 'NY'
                WHEN 'FLORIDA' THEN 'FL' WHEN 'TEXAS' THEN 'TX' ELSE trim(upper(home_state)) END AS home_state_clean,
           CASE WHEN trim(upper(coalesce(marketing_opt_in, ''))) IN ('YES', 'Y') THEN 'Y' ELSE 'N' END AS marketing_opt_in_clean,
           first_name || ' ' || last_name AS full_name
    FROM dim_guest
)
SELECT guest_id, first_name, last_name, email, birthdate, home_state, marketing_opt_in, home_state_clean, marketing_opt_in_clean FROM gc
