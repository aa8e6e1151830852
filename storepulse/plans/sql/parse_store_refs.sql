-- Distinct raw store references with parsed code and flags (DuckDB).
SELECT
  r.store_ref,
  r.store_id,
  lower(regexp_replace(r.store_ref,
    '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
    '', 'g')) IN ('delivery', 'market_research', 'last_purchase_store', 'physical') AS placeholder,
  COALESCE(r.store_id IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL), false) AS known_store,
  r.rows
FROM (
  SELECT store_ref,
    TRY_CAST(regexp_extract(replace(store_ref, '+', ' '), '^[ \t\n\r\f]*L?([0-9]+)', 1) AS BIGINT) AS store_id,
    CAST(count(*) AS BIGINT) AS rows
  FROM nps_responses
  WHERE store_ref IS NOT NULL
  GROUP BY store_ref
) AS r
