-- dim_ticket_clean: what the query of this name returns, stated in DuckDB SQL over the raw tables.
SELECT ticket_type_id, ticket_type_name, base_price_cents, restrictions, base_price_cents / 100.0 AS base_price_dollar FROM dim_ticket
