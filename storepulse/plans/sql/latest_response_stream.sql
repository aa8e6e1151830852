-- After the whole stream: exactly the cleaned answers (DuckDB).
SELECT * FROM clean_store_responses
