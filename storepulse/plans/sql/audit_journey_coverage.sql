-- Rows kept and dropped by the journey filter (DuckDB).
SELECT CAST(date_trunc('month', CAST(survey_answered_at AS DATE)) AS DATE) AS month, journey,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(CASE WHEN journey LIKE '%physical%' OR journey LIKE '%transactional%' THEN 1 END) AS BIGINT) AS kept,
  CAST(count(*) - count(CASE WHEN journey LIKE '%physical%' OR journey LIKE '%transactional%' THEN 1 END) AS BIGINT) AS dropped
FROM nps_responses
GROUP BY 1, 2
