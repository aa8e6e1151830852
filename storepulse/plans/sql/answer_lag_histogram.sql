-- Order-to-answer delay buckets per order month (DuckDB).
WITH units AS (
  SELECT DISTINCT id, survey_answered_at, order_created_at FROM nps_responses
  WHERE (journey LIKE '%physical%' OR journey LIKE '%transactional%') AND store_ref IS NOT NULL AND classification IS NOT NULL
    AND NOT (lower(regexp_replace(store_ref, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('delivery', 'market_research', 'last_purchase_store', 'physical'))
), lags AS (
  SELECT CAST(date_trunc('month', CAST(order_created_at AS DATE)) AS DATE) AS month,
    CAST(survey_answered_at AS DATE) - CAST(order_created_at AS DATE) AS lag
  FROM units
)
SELECT month,
  CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'negative' WHEN lag <= 7 THEN '0-7' WHEN lag <= 30 THEN '8-30'
       WHEN lag <= 37 THEN '31-37' WHEN lag <= 60 THEN '38-60' ELSE '61+' END AS bucket,
  CAST(count(*) AS BIGINT) AS answers
FROM lags GROUP BY 1, 2
