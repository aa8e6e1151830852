-- Consecutive class pairs per customer (DuckDB).
WITH answers AS (
  SELECT DISTINCT tax_id, response_id, date_modified, classification
  FROM nps_consolidated
  WHERE tax_id IS NOT NULL AND classification IN ('promoter', 'neutral', 'detractor')
), pairs AS (
  SELECT tax_id,
    lag(classification) OVER (PARTITION BY tax_id ORDER BY date_modified, response_id, classification) AS from_class,
    classification AS to_class
  FROM answers
)
SELECT from_class, to_class, CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT tax_id) AS BIGINT) AS customers
FROM pairs WHERE from_class IS NOT NULL
GROUP BY from_class, to_class
