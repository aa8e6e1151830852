-- Store-days with detractors at half or more of on-time answers (DuckDB).
WITH rows AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(replace(store_ref, '+', ' '), '^[ \t\n\r\f]*L?([0-9]+)', 1) AS BIGINT) AS store_id, CAST(survey_answered_at AS DATE) AS day, id, classification, received_at
  FROM nps_responses
  WHERE (journey LIKE '%physical%' OR journey LIKE '%transactional%') AND store_ref IS NOT NULL AND classification IS NOT NULL
    AND NOT (lower(regexp_replace(store_ref, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('delivery', 'market_research', 'last_purchase_store', 'physical')) AND survey_answered_at IS NOT NULL
), on_time AS (
  SELECT * FROM rows
  WHERE store_id IS NOT NULL AND received_at <= CAST(day AS TIMESTAMP) + INTERVAL 72 HOUR
), per_day AS (
  SELECT store_id, day, count(DISTINCT id) AS answers,
    count(DISTINCT CASE WHEN classification = 'detractor' THEN id END) AS detractors
  FROM on_time GROUP BY store_id, day
)
SELECT store_id, day, CAST(answers AS BIGINT) AS answers, CAST(detractors AS BIGINT) AS detractors,
  CAST(detractors AS DOUBLE) / answers AS share
FROM per_day
WHERE answers >= 5 AND CAST(detractors AS DOUBLE) / answers >= 0.5
