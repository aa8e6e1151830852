-- After the whole stream: trailing spend per tax id (DuckDB).
SELECT * FROM customer_trailing_spend
