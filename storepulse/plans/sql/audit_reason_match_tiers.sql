-- Answers and rows per month and match tier (DuckDB).
SELECT CAST(date_trunc('month', ref_date) AS DATE) AS month, match_tier,
  CAST(count(DISTINCT response_id) AS BIGINT) AS answers, CAST(count(*) AS BIGINT) AS rows
FROM map_response_reasons GROUP BY 1, 2
