-- Raw store references by category (DuckDB).
WITH r AS (
  SELECT store_ref, TRY_CAST(regexp_extract(replace(store_ref, '+', ' '), '^[ \t\n\r\f]*L?([0-9]+)', 1) AS BIGINT) AS store_id,
    CASE WHEN store_ref IS NULL THEN 'missing'
         WHEN lower(regexp_replace(store_ref, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('delivery', 'market_research', 'last_purchase_store', 'physical') THEN 'placeholder'
         WHEN TRY_CAST(regexp_extract(replace(store_ref, '+', ' '), '^[ \t\n\r\f]*L?([0-9]+)', 1) AS BIGINT) IS NULL THEN 'unparseable'
         WHEN TRY_CAST(regexp_extract(replace(store_ref, '+', ' '), '^[ \t\n\r\f]*L?([0-9]+)', 1) AS BIGINT) NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL) THEN 'unknown'
         ELSE 'valid' END AS category
  FROM nps_responses
)
SELECT category, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT store_ref) AS BIGINT) AS spellings,
  CAST(count(DISTINCT store_id) AS BIGINT) AS stores
FROM r GROUP BY category
